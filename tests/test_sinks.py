"""Tests for atomic table writes, the commit log and key-filtered reads."""

from __future__ import annotations

from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from duebook.operators.joins import MAX_PUSHDOWN_KEYS, KeyFilter
from duebook.sinks import KeyedTable, PartitionedTable, Table
from duebook.sinks.commits import CommitLog
from tests.support import assert_same_rows, create_df


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, rows, "key long, value string")


def test_read_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_replace_supports_self_overwrite_and_is_atomic(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path)).replace(pairs((1, "a")))
    table.replace(table.read().selectExpr("key + 1 AS key", "value"))
    with pytest.raises(PySparkException):
        table.replace(spark.range(4).selectExpr("1 div (id - 3) AS key"))
    assert_same_rows(table.read(), [(2, "a")])
    assert len(table.log.superseded()) == 2


def test_append_skips_replayed_batch_even_when_compaction_is_due(
    spark, tmp_path, pairs
):
    table = Table(spark, str(tmp_path), max_folders=2)
    for batch_id in (0, 1, 1, 2, 2):
        assert_same_rows(
            table.append(pairs((batch_id, "a")), batch_id).last_written(),
            [(batch_id, "a")],
        )
    assert_same_rows(table.read(), [(0, "a"), (1, "a"), (2, "a")])
    assert len(table.log.current()["folders"]) == 2


def test_concurrent_commit_fails_for_second_writer(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    base_commit = log.latest()
    log.commit(base_commit, ["first"])
    with pytest.raises(RuntimeError, match="another job"):
        log.commit(base_commit, ["second"])
    assert log.current()["folders"] == ["first"]


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, tmp_path, pairs
):
    table = PartitionedTable(spark, str(tmp_path), "key").replace(
        pairs((1, "a"), (2, "b"), (3, "c"), (None, "d"))
    )
    table.replace_partitions(pairs((1, "new"), (3, "not asked for")), [1, 2])
    assert_same_rows(table.read(), [(1, "new"), (3, "c"), (None, "d")])
    assert len(table.read([3]).inputFiles()) == 1
    assert table.read([2]).isEmpty()


def test_partitioned_append_preserves_existing_files(spark, tmp_path, pairs):
    table = PartitionedTable(spark, str(tmp_path), "key")
    initial_files = table.append(pairs((1, "a"), (2, "b"))).read().inputFiles()
    assert set(table.append(pairs((1, "c"))).read().inputFiles()) > set(initial_files)
    assert_same_rows(table.read([1]), [(1, "a"), (1, "c")])


def test_upserts_and_deletes_apply_before_and_after_compaction(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_folders=3)
    table.upsert(pairs((1, "a"), (1, "b"), (2, "c"), (None, "d")))
    table.upsert(pairs((1, "e"), (None, "f")), removed=pairs((2, None)))
    assert_same_rows(table.read(), [(1, "e"), (None, "f")])
    table.upsert(pairs((2, "g"), (2, "g")), batch=0)
    for _ in range(2):
        table.upsert(pairs((3, "h")), batch=1, removed=pairs((None, None)))
    assert_same_rows(table.read(), [(1, "e"), (2, "g"), (2, "g"), (3, "h")])
    assert len(table.log.current()["folders"]) == 2


def test_latest_commit_is_found_without_directory_listing(spark, tmp_path):
    writer = CommitLog(spark, str(tmp_path))
    reader = CommitLog(spark, str(tmp_path))
    for version in range(1, 20):
        writer.commit(writer.latest(), [])
        assert CommitLog(spark, str(tmp_path)).latest()["version"] == version
    reader._files = Mock(
        wraps=SimpleNamespace(exists=reader._files.exists, open=reader._files.open)
    )
    assert reader.latest()["version"] == 19 and reader._files.exists.call_count < 10


def test_single_key_filter_is_pushed_down_to_sorted_table_scan(spark, tmp_path):
    df = spark.range(400_000).selectExpr("pmod(hash(id), 50000)::long AS key", "id")
    table = Table(spark, str(tmp_path), sorted_by="key").replace(df)
    filtered_df = table.read_for(
        KeyFilter(create_df(spark, [(777,), (None,)], "key long"), "key")
    )
    assert_same_rows(filtered_df, df.filter("key = 777").collect())
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 400_000 / 4


def test_key_filter_falls_back_to_join_above_pushdown_limit(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), ["key"], sorted_by="key")
    table.upsert(pairs((1, "a"), (2, "b"), (-1, "c"))).upsert(pairs((1, "d")))
    key_filter = KeyFilter(spark.range(MAX_PUSHDOWN_KEYS + 1).toDF("key"), "key")
    assert_same_rows(table.read_for(key_filter), [(1, "d"), (2, "b")])
