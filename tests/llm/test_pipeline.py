from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from corpus_pipeline import STAGES, main, run, run_with_checkpoints, stage_counts
from duebook.session import checkpoint
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    LABELS_SCHEMA,
    generate_edge_case_documents,
    to_row_counts,
    create_df,
    build_tiktoken_encoding,
    generate_text,
    with_dummy_columns,
)


def write_corpus(
    spark, folder: Path, docs: list, labels: list, benchmark_items: list
) -> str:
    create_df(spark, docs).withColumn(
        "n_chars", length("text").cast("long")
    ).write.parquet(f"{folder}/documents.parquet")
    create_df(spark, labels, LABELS_SCHEMA).write.parquet(f"{folder}/labels.parquet")
    create_df(spark, benchmark_items, BENCHMARK_SCHEMA).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    # "grubnik" is a made-up insult.
    labelled_docs = [
        (n, f"{generate_text(n, 100)}{' grubnik grubnik' * (n % 4 == 0)}")
        for n in range(100, 200)
    ]
    passage = generate_text(1, 60)
    benchmark_text = generate_text(2, 20)
    injected_docs = {
        1: f"{generate_text(3, 200)} grubnik grubnik grubnik",
        2: generate_text(3, 200),
        3: f"{generate_text(3, 200)} again",
        4: f"{generate_text(4, 90)}\n{passage}",
        5: f"{passage}\n{generate_text(5, 90)}",
        6: f"{benchmark_text} {generate_text(6, 90)}",
        7: f"{benchmark_text} {generate_text(7, 900)}",
    }
    labels = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id, _ in labelled_docs]
    result = run(
        spark,
        write_corpus(
            spark,
            tmp_path,
            [*labelled_docs, *injected_docs.items()],
            labels,
            [(1, benchmark_text)],
        ),
    ).collect()
    encoding = build_tiktoken_encoding()
    texts = {
        row.doc_id: encoding.decode(np.frombuffer(row.token_ids, "<u4").tolist())
        for row in result
    }
    expected_retained = {
        2: injected_docs[2],
        4: f"{generate_text(4, 90)}\n",
        5: generate_text(5, 90),
        7: injected_docs[7],
    }
    assert texts == expected_retained | {
        doc_id: text for doc_id, text in labelled_docs if doc_id % 4
    }


@pytest.mark.parametrize("stage", ["near_dedup", "substring_dedup"])
def test_dedup_stage_output_plan_shuffles_text_once(spark, tmp_path, stage):
    session = spark.newSession()
    source_dir = write_corpus(spark, tmp_path, [(1, "a"), (2, "a")], [], [])
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    result = dict(STAGES)[stage](
        session, session.read.parquet(f"{source_dir}/documents.parquet"), source_dir
    )
    plan = session._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*(?:text|first)#", plan)) == 1


@pytest.mark.parametrize(
    "rows", [[], generate_edge_case_documents()], ids=["empty", "awkward"]
)
def test_stages_preserve_schema_and_handle_edge_cases(spark, tmp_path, rows):
    source_dir = write_corpus(spark, tmp_path, rows, [], [])
    extra_columns = (
        "score",
        "key",
        "kept",
        "n_words",
        "contaminated",
        "token_ids",
        "a.b",
    )
    docs = with_dummy_columns(
        spark.read.parquet(f"{source_dir}/documents.parquet"), *extra_columns
    )
    for _, stage in STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, checkpoint(stage(spark, docs, source_dir))
        assert docs.dtypes == input_dtypes
    assert all(
        row[2:] == (None if row.text is None else len(row.text), *extra_columns)
        for row in docs.collect()
    )
    assert to_row_counts(STAGES[-1][1](spark, docs, source_dir), "doc_id") == Counter(
        (doc_id,) for doc_id, _ in set(rows)
    )


def test_checkpointed_run_persists_each_stage_output(spark, tmp_path):
    docs = [
        (1, generate_text(1, 80)),
        (2, generate_text(1, 80)),
        (3, generate_text(2, 20)),
        (4, None),
    ]
    source_dir = write_corpus(spark, tmp_path, docs, [], [(1, generate_text(2, 20))])
    output_dir = f"{tmp_path}/stages"
    main(["--source", source_dir, "--output", output_dir])
    assert [row.documents for row in stage_counts(spark, output_dir).collect()] == [
        4,
        3,
        3,
        2,
        2,
    ]
    n_tokens = len(build_tiktoken_encoding().encode_ordinary(generate_text(1, 80)))
    assert to_row_counts(
        run_with_checkpoints(spark, source_dir, output_dir), "doc_id", "n_tokens"
    ) == Counter([(1, n_tokens), (4, 0)])


def test_interrupted_run_resumes_and_source_changes_invalidate_checkpoints(
    spark, tmp_path, monkeypatch
):
    source_dir = write_corpus(spark, tmp_path, [(1, "a")], [], [])
    output_dir = f"{tmp_path}/stages"
    calls = []

    def make_stage(name: str):
        def passthrough(spark, docs, sf_dir):
            calls.append(name)
            if calls == ["first", "second"]:
                raise InterruptedError
            return docs

        return name, passthrough

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    with pytest.raises(InterruptedError):
        run_with_checkpoints(spark, source_dir, output_dir)
    for _ in range(2):
        assert run_with_checkpoints(spark, source_dir, output_dir).count() == 1
    assert calls == ["first", "second", "second"]
    new_docs = create_df(spark, [(2, "b", 1)], "doc_id long, text string, n_chars long")
    new_docs.write.mode("append").parquet(f"{source_dir}/documents.parquet")
    assert run_with_checkpoints(spark, source_dir, output_dir).count() == 2
    assert calls[3:] == ["first", "second"]
