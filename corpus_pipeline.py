"""Turn raw documents into tokens for training: filter, deduplicate, decontaminate and encode.

Each stage reads the previous stage's output from Parquet. All but the last preserve their input
columns, including any extra ones. Null and empty texts pass through every stage, and empty input
produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from duebook.llm.bpe import encode_and_decode, with_digests
from duebook.llm.corpus import fingerprint_table_files, read_table
from duebook.llm.decontamination import drop_contaminated
from duebook.llm.near_duplicates import drop_near_duplicates
from duebook.llm.repeated_passages import cut_repeated_passages
from duebook.llm.toxicity import train_corpus_model, drop_toxic
from duebook.session import build_session, checkpoint, temporary_steps
from duebook.sinks.tables import Table

SOURCES = ("documents", "labels", "benchmark")


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Without labels, nothing is dropped."""
    return drop_toxic(docs, train_corpus_model(spark, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle overlap), keeping the smallest id per group."""
    return drop_near_duplicates(docs, shingle_size=5, threshold=0.8)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 35 words and recompute `n_chars`. No rows are dropped."""
    deduped = cut_repeated_passages(docs.drop("n_chars"), window=35).withColumn(
        "n_chars", length("text").cast("long")
    )
    return deduped.to(docs.schema.toNullable())


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with SHA-256 digests of the ids and the decoded text."""
    encoded = with_digests(encode_and_decode(docs))
    return encoded.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the `documents` table in `sf_dir` and return the tokenized result."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with temporary_steps(spark) as persist_result:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like `run`, but write each stage's output to a `Table` under `folder` so an interrupted run can resume.

    A stage is skipped if its table was built from the same source files. Nothing is deleted.
    """
    fingerprints = {
        name: fingerprint_table_files(spark, sf_dir, name) for name in SOURCES
    }
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = Table(spark, f"{folder}/{name}")
        if table.notes() != fingerprints:
            with temporary_steps(spark):
                table.replace(stage(spark, docs, sf_dir), **fingerprints)
        docs = table.read()
    return docs


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document count after each stage of a completed `run_with_checkpoints`, in stage order."""
    counts = []
    for step, (name, _) in enumerate(STAGES, start=1):
        stage_output = Table(spark, f"{folder}/{name}").read()
        counts.append(
            stage_output.selectExpr(
                f"{step} AS step", f"'{name}' AS stage", "count(*) AS documents"
            )
        )
    return reduce(DataFrame.union, counts).orderBy("step")


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--source", required=True, metavar="FOLDER", help=f"holds {', '.join(SOURCES)}"
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="name it again to go on after a stop",
    )
    arguments = parser.parse_args(argv)
    spark = build_session()
    run_with_checkpoints(spark, arguments.source, arguments.output)
    stage_counts(spark, arguments.output).show()


if __name__ == "__main__":
    main()
