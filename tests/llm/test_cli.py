from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from duebook.llm.cli import main
from duebook.llm.isolation_forest import IsolationForest
from duebook.llm.quality import QualityModel
from duebook.llm.token_shards import ShardLayout
from duebook.llm.toxicity import ToxicityModel, train_toxicity
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    LABELS_SCHEMA,
    to_row_counts,
    create_df,
    build_tiktoken_encoding,
    generate_text,
    split_words,
    with_dummy_columns,
)

# "grubnik" is a made-up insult.
LABELLED_TEXTS = {
    n: f"{generate_text(n, 60)}{' grubnik grubnik' * (n % 4 == 0)}"
    for n in range(100, 200)
}
TEXTS = LABELLED_TEXTS | {
    1: generate_text(1, 80),
    2: generate_text(1, 80),
    3: generate_text(2, 20),
    4: None,
}
TOXIC_DOC_IDS = set(range(100, 200, 4))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    with_dummy_columns(create_df(spark, TEXTS.items()), "kept", "score").coalesce(
        1
    ).write.parquet(f"{corpus_dir}/docs")
    create_df(
        spark, [(n, 1, int(n in TOXIC_DOC_IDS)) for n in LABELLED_TEXTS], LABELS_SCHEMA
    ).write.parquet(f"{corpus_dir}/labels")
    create_df(spark, [(1, TEXTS[3])], BENCHMARK_SCHEMA).write.parquet(
        f"{corpus_dir}/benchmark"
    )
    return corpus_dir


@pytest.fixture
def command(corpus, tmp_path):
    """Provide a CLI runner that replaces `{}` with the corpus path and returns the output directory."""

    def run_command(command_line: str) -> str:
        name, *options = command_line.replace("{}", str(corpus)).split()
        main([name, *options, "--output", f"{tmp_path}/{name}"])
        return f"{tmp_path}/{name}"

    return run_command


def expected_rows_without(dropped_ids: set[int]) -> Counter:
    return Counter(
        (doc_id, text, "kept", "score")
        for doc_id, text in TEXTS.items()
        if doc_id not in dropped_ids
    )


@pytest.mark.parametrize(
    ("kind", "dropped"), [("toxicity", TOXIC_DOC_IDS), ("quality", {3, 4})]
)
def test_saved_model_filters_documents(spark, command, kind, dropped):
    model_dir = command(f"train_{kind} --docs {{}}/docs --labels {{}}/labels")
    assert to_row_counts(
        spark.read.parquet(
            command(f"filter_{kind} --docs {{}}/docs --model {model_dir}")
        )
    ) == expected_rows_without(dropped)


def test_removes_duplicates_and_contaminated_documents(spark, command):
    assert to_row_counts(
        spark.read.parquet(command("dedup_documents --docs {}/docs --threshold 0.9"))
    ) == expected_rows_without({2})
    assert to_row_counts(
        spark.read.parquet(
            command("decontaminate --docs {}/docs --benchmark {}/benchmark")
        )
    ) == expected_rows_without({3})
    deduplicated_df = spark.read.parquet(
        command("dedup_passages --docs {}/docs --window 50")
    )
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == TEXTS | {
        1: "",
        2: "",
    }


def test_saved_language_model_vocabulary_covers_training_corpus(spark, command):
    model_dir = command("train_ngrams --docs {}/docs --order 2")
    scores = spark.read.parquet(
        command(f"score_ngrams --docs {{}}/docs --model {model_dir}")
    )
    assert to_row_counts(scores, "doc_id", "n_known") == Counter(
        (doc_id, len(split_words(text)) + 1) for doc_id, text in TEXTS.items()
    )


def test_encode_and_decode_commands_round_trip(spark, command):
    decoded_df = spark.read.parquet(
        command(f"decode --encoded {command('encode --docs {}/docs')}")
    )
    assert to_row_counts(decoded_df, "doc_id", "decoded") == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in TEXTS.items()
    )


def test_shards_contain_all_documents_and_tokens(spark, command):
    sharded_df = spark.read.parquet(
        command("shard_documents --docs {}/docs --shards 2")
    )
    assert to_row_counts(sharded_df, "shard") == {(0,): 52, (1,): 52}
    layout = ShardLayout.read(
        command("shard_tokens --docs {}/docs --sequence-length 64")
    )
    encoding = build_tiktoken_encoding()
    assert layout.n_tokens == sum(
        len(encoding.encode_ordinary(text or "")) + 1 for text in TEXTS.values()
    )


def test_does_not_overwrite_existing_output(spark, corpus, command):
    # Synthetic conversation turn.
    turns = create_df(
        spark,
        [(1, 0, "user", "hi")],
        "conv_id long, turn int, role string, text string",
    )
    turns.write.parquet(f"{corpus}/turns")
    output_dir = command("format_chat --turns {}/turns")
    with pytest.raises(AnalysisException, match="already exists"):
        command("format_chat --turns {}/turns")
    assert (
        spark.read.parquet(output_dir).first().formatted == "<s>[INST]user[/INST]hi</s>"
    )


@pytest.mark.parametrize("labelled", ["true", "false"])
def test_toxicity_model_scores_are_unchanged_after_reload(
    spark, corpus, tmp_path, labelled
):
    docs, labels = (
        spark.read.parquet(f"{corpus}/{name}") for name in ("docs", "labels")
    )
    model = train_toxicity(docs, labels.filter(labelled))
    texts = pa.array(TEXTS.values())
    model.write(spark, str(tmp_path))
    assert (
        ToxicityModel.read(spark, str(tmp_path)).score(texts).tolist()
        == model.score(texts).tolist()
    )
    with pytest.raises(FileExistsError):
        model.write(spark, str(tmp_path))


def test_quality_model_scores_are_unchanged_after_reload(spark, tmp_path):
    features = np.random.default_rng(0).normal(size=(100, 4))
    model = QualityModel(IsolationForest.fit(features, trees=5), threshold=0.61)
    model.write(spark, str(tmp_path))
    reloaded = QualityModel.read(spark, str(tmp_path))
    assert (
        reloaded.threshold == 0.61
        and reloaded.forest.anomaly(features).tolist()
        == model.forest.anomaly(features).tolist()
    )
    with pytest.raises(FileExistsError):
        model.write(spark, str(tmp_path))
