"""Run one operator over Parquet tables. Every command writes to a new `--output` folder."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame

from duebook.llm import (
    bpe,
    chat,
    decontamination,
    language_model,
    quality,
    sharding,
    token_shards,
    toxicity,
)
from duebook.llm.files import qualify_path
from duebook.llm.near_duplicates import drop_near_duplicates
from duebook.llm.repeated_passages import cut_repeated_passages
from duebook.llm.rule_statistics import rule_statistics
from duebook.session import build_session, temporary_steps

# Maps parameter annotations to argparse types. DataFrame parameters are passed as table paths.
ARGUMENT_TYPES = {
    "DataFrame": str,
    "str": str,
    "str | None": str,
    "int": int,
    "float": float,
}


def train_quality(
    docs: DataFrame, labels: DataFrame, output: str, sample_size: int = 20_000
) -> None:
    """Train and save a document quality classifier from the `quality` labels."""
    quality.fit_quality(rule_statistics(docs), labels, sample_size).write(
        docs.sparkSession, output
    )


def filter_quality(docs: DataFrame, model: str, output: str) -> None:
    """Keep the documents that pass the heuristic rules and a saved quality model."""
    quality.drop_low_quality(
        docs, quality.QualityModel.read(docs.sparkSession, model)
    ).write.parquet(output)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, output: str, sample_size: int = 30_000
) -> None:
    """Train and save a toxicity classifier from the `toxic` labels."""
    toxicity.train_toxicity(docs, labels, sample_size).write(docs.sparkSession, output)


def filter_toxicity(docs: DataFrame, model: str, output: str) -> None:
    """Drop the documents that a saved model classifies as toxic."""
    toxicity.drop_toxic(
        docs, toxicity.ToxicityModel.read(docs.sparkSession, model)
    ).write.parquet(output)


def dedup_documents(
    docs: DataFrame, output: str, shingle_size: int = 5, threshold: float = 0.8
) -> None:
    """Keep one document from each cluster of near duplicates."""
    drop_near_duplicates(docs, shingle_size, threshold).write.parquet(output)


def dedup_passages(docs: DataFrame, output: str, window: int = 35) -> None:
    """Remove duplicate passages that are at least one window long."""
    cut_repeated_passages(docs, window).write.parquet(output)


def decontaminate(docs: DataFrame, benchmark: DataFrame, output: str) -> None:
    """Drop the documents in which at least 5 percent of the words overlap with benchmark text."""
    decontamination.drop_contaminated(docs, benchmark).write.parquet(output)


def train_ngrams(docs: DataFrame, output: str, order: int = 3) -> None:
    """Train and save an n-gram language model."""
    language_model.train_language_model(docs, output, order)


def score_ngrams(docs: DataFrame, model: str, output: str) -> None:
    """Score each document by its probability under a saved language model."""
    ngram_model = language_model.LanguageModel.read(
        qualify_path(docs.sparkSession, model)
    )
    language_model.score_documents(docs, ngram_model).write.parquet(output)


def encode(docs: DataFrame, output: str, rank_file: str | None = None) -> None:
    """Add the token ids of every text."""
    bpe.encode(docs, rank_file).write.parquet(output)


def decode(encoded: DataFrame, output: str, rank_file: str | None = None) -> None:
    """Add the bytes decoded from the token ids."""
    bpe.decode(encoded, rank_file).write.parquet(output)


def shard_documents(docs: DataFrame, output: str, shards: int, seed: int = 0) -> None:
    """Shuffle the documents into shards of equal row counts."""
    sharding.write_shards(sharding.assign_shards(docs, shards, seed), output)


def shard_tokens(
    docs: DataFrame,
    output: str,
    sequence_length: int = 2048,
    seed: int = 0,
    rank_file: str | None = None,
) -> None:
    """Write binary token files in shuffled training order."""
    token_shards.write_token_shards(
        docs, output, sequence_length, seed=seed, rank_file=rank_file
    )


def format_chat(turns: DataFrame, output: str, turns_per_part: int = 256) -> None:
    """Format conversations for training, with loss mask spans."""
    chat.format_conversations(turns, turns_per_part).write.parquet(output)


COMMANDS = (
    train_quality,
    filter_quality,
    train_toxicity,
    filter_toxicity,
    dedup_documents,
    dedup_passages,
    decontaminate,
    train_ngrams,
    score_ngrams,
    encode,
    decode,
    shard_documents,
    shard_tokens,
    format_chat,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    spark = build_session()
    table_params = [
        name
        for name, annotation in command.__annotations__.items()
        if annotation == "DataFrame"
    ]
    with temporary_steps(spark):
        command(
            **options
            | {name: spark.read.parquet(options[name]) for name in table_params}
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="duebook.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            required = parameter.default is parameter.empty
            argument_kwargs = (
                {"required": True}
                if required
                else {"default": parameter.default, "help": "default: %(default)s"}
            )
            subparser.add_argument(
                "--" + name.replace("_", "-"),
                type=ARGUMENT_TYPES[parameter.annotation],
                **argument_kwargs,
            )
    return parser
