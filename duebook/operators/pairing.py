"""One-to-one matching by nearest date, without materializing all candidate pairs.

The result is equivalent to a greedy pass over all candidates ordered by gap, left id and right id,
accepting each pair whose records are both unmatched. For a given gap, each left record in id order
matches the unmatched right record with the smallest id on either of the two days at that gap.
"""

from __future__ import annotations

import sys
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    pmod,
    struct,
)

from duebook.operators.groups import Groups, HotGroups, apply_per_group
from duebook.operators.joins import attach
from duebook.operators.skew import get_rows_per_task
from duebook.session import checkpoint

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_COLUMNS = ("left_id", "right_id", "gap")
PAIRS_PER_BATCH = 10_000


def match_nearest_by_date(
    left: DataFrame, right: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Match records with equal `keys` that are at most `max_gap` days apart, nearest first.

    Both inputs need integer keys, a `day` and an `id` that is unique within the keys; nulls never
    match. The result has the keys, `left_id`, `right_id` and `gap`.
    """
    columns = [*keys, "id", "unix_date(day) AS day"]
    combined = left.selectExpr(*columns, "1 AS is_left").union(
        right.selectExpr(*columns, "0 AS is_left")
    )
    records = checkpoint(combined.dropna())

    def match_groups(groups: Groups) -> DataFrame:
        if isinstance(groups, HotGroups):
            return _match_skewed_groups(groups.select(records), groups, max_gap)
        return _match_small_groups(groups.select(records), groups, max_gap)

    return apply_per_group(keys, [records], match_groups)


def _match_small_groups(records: DataFrame, groups: Groups, max_gap: int) -> DataFrame:
    """Match groups that fit in one task. If either side has a single record, its best candidate is the only match."""
    keys = groups.keys
    window, side_cols = Window.partitionBy(*keys), {}
    for side, is_left in (("left", 1), ("right", 0)):
        record = expr(f"if(is_left = {is_left}, struct(id, day), NULL)")
        side_cols |= {
            f"{side}s": count(record).over(window),
            f"{side}_item": coalesce(record, F.max(record).over(window)),
        }
    with_counts = groups.arrange(records).withColumns(side_cols)
    candidates = with_counts.filter("least(lefts, rights) = 1").selectExpr(
        *keys,
        "left_item.id AS left_id",
        "right_item.id AS right_id",
        "bigint(abs(left_item.day - right_item.day)) gap",
    )
    best_match = F.min(struct("gap", "left_id", "right_id")).alias("best")
    single_pairs = (
        candidates.filter(col("gap") <= max_gap)
        .groupBy(*keys)
        .agg(best_match)
        .select(*keys, "best.*")
    )
    many_to_many_pairs = _match_within_partitions(
        groups.arrange(with_counts.filter("least(lefts, rights) > 1")),
        keys,
        range(max_gap + 1),
    )
    return many_to_many_pairs.drop("right_day").unionByName(single_pairs)


def _match_within_partitions(
    records: DataFrame, keys: Sequence[str], gaps: Sequence[int]
) -> DataFrame:
    """Run greedy matching on each group. All records of a group must be in the same partition."""
    sorted_df = records.sortWithinPartitions(*keys, "id").select(
        *keys, "id", "day", "is_left"
    )
    names = [*keys, *PAIR_COLUMNS, "right_day"]
    return sorted_df.mapInArrow(
        partial(_match_sorted_batches, names=names, gaps=gaps),
        ", ".join(f"{name} long" for name in names),
    )


def _match_skewed_groups(records: DataFrame, groups: Groups, max_gap: int) -> DataFrame:
    """Match groups that are too large for one task, one gap at a time.

    For a given gap, days form chains that alternate between left and right. In a chain of up to three
    days, any left record can match any right record, so matching reduces to a join on rank regardless
    of row count. Longer chains are processed sequentially, one page at a time.
    """
    keys = groups.keys
    results = []
    page_size = get_rows_per_task(records.sparkSession)
    for gap in range(max_gap + 1):
        if (chains := checkpoint(_find_day_chains(records, keys, gap))).isEmpty():
            continue
        with_chain = attach(records, chains, [*keys, "day", "is_left"], "inner")
        with_queue = with_chain.withColumn(
            "queue", expr("if(is_long AND is_left = 0, day, NULL)")
        )
        numbered = groups.number(
            with_queue, "turn", ["id"], ["chain", "is_left", "queue"]
        )
        ranked = checkpoint(
            numbered.selectExpr(
                "*", f"if(is_long, (turn - 1) div {page_size}, -1) AS page"
            ),
            "page",
        )
        paginated_pairs = _match_paginated(
            ranked, chains.filter("is_long AND is_left = 0"), keys, gap
        )
        pairs = checkpoint(
            reduce(
                DataFrame.union,
                paginated_pairs,
                _match_by_rank(ranked.filter("page = -1"), keys, gap),
            )
        )
        matched_ids = pairs.selectExpr(
            *keys, "stack(2, left_id, 1, right_id, 0) AS (id, is_left)"
        )
        records = checkpoint(
            records.join(matched_ids, matched_ids.columns, "left_anti")
        )
        results.append(pairs)
    empty_df = records.limit(0).select(
        *keys, *(col("id").alias(name) for name in PAIR_COLUMNS)
    )
    return reduce(DataFrame.union, results, empty_df)


def _match_paginated(
    ranked: DataFrame, right_days: DataFrame, keys: Sequence[str], gap: int
) -> Iterator[DataFrame]:
    """Yield the matches between each page of left records and the next unmatched right records `gap` days away.

    The only state carried between pages is each day's offset, `taken`. It has one row per hot group
    and calendar day, so it is broadcast, and each iteration reads only the pages it needs.
    """
    page_size = get_rows_per_task(ranked.sparkSession)
    day_keys = [*keys, "day"]
    offsets = right_days.selectExpr(*day_keys, "0L AS taken")
    for page in range(ranked.agg(F.max("page")).first()[0] + 1):
        left_df = ranked.filter(f"page = {page} AND is_left = 1")
        candidate_counts = (
            left_df.selectExpr(
                *keys, f"explode(array(day - {gap}, day + {gap})) AS day"
            )
            .groupBy(day_keys)
            .count()
        )
        read_ranges = candidate_counts.join(broadcast(offsets), day_keys)
        pages_expr = f"explode(sequence(taken div {page_size}, (taken + count - 1) div {page_size}))"
        page_filter = col("page").isin(
            [row[0] for row in read_ranges.selectExpr(pages_expr).distinct().collect()]
        )
        right_df = (
            ranked.filter(page_filter)
            .filter("is_left = 0")
            .join(broadcast(read_ranges), day_keys)
        )
        candidates = left_df.unionByName(
            right_df.filter("turn - taken BETWEEN 1 AND count").select(left_df.columns)
        )
        pairs = checkpoint(
            _match_within_partitions(
                candidates.repartition(*keys, "chain"), [*keys, "chain"], [gap]
            )
        )
        offset_updates = offsets.union(pairs.selectExpr(*keys, "int(right_day)", "1L"))
        offsets = checkpoint(
            offset_updates.groupBy(day_keys).agg(F.sum("taken").alias("taken"))
        )
        yield pairs.select(*keys, *PAIR_COLUMNS)


def _find_day_chains(records: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Return the days with an opposite-side record `gap` days away, labeled with the first day of their `chain`."""
    # These windows sort distinct days rather than records, so their size is bounded by the date range.
    window = Window.partitionBy(*keys, pmod("day", lit(max(gap, 1)))).orderBy(
        "day", "is_left"
    )
    continues_chain = (lag("day").over(window) == col("day") - gap) & (
        lag("is_left").over(window) != col("is_left")
    )
    days = (
        records.select(*keys, "day", "is_left")
        .distinct()
        .withColumn("follows", continues_chain)
    )
    with_chain = days.withColumn(
        "chain", F.max(expr("if(follows, NULL, day)")).over(window)
    )
    with_length = with_chain.withColumn(
        "days", count("*").over(Window.partitionBy(*keys, "chain"))
    )
    return with_length.filter("days > 1").selectExpr(
        *keys, "day", "is_left", "chain", "days > 3 AS is_long"
    )


def _match_by_rank(ranked: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    ids_by_rank = ranked.groupBy(*keys, "chain", "turn").agg(
        expr("max(id) FILTER (WHERE is_left = 1) AS left_id"),
        expr("max(id) FILTER (WHERE is_left = 0) AS right_id"),
    )
    return ids_by_rank.dropna().selectExpr(
        *keys, "left_id", "right_id", f"{gap}L AS gap"
    )


def _match_sorted_batches(
    batches: Iterator[pa.RecordBatch], names: list[str], gaps: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy().tolist() for column in batch.columns))
    )
    groups = groupby(rows, itemgetter(slice(names.index("left_id"))))
    pairs = (
        key + pair for key, records in groups for pair in _match_group(records, gaps)
    )
    for batch in batched(pairs, PAIRS_PER_BATCH):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*batch)], names
        )


def _match_group(
    records: Iterable[tuple], gaps: Sequence[int]
) -> Iterator[tuple[int, int, int, int]]:
    unmatched_left = []
    unmatched_right = defaultdict(deque)
    for *_, record_id, day, is_left in records:
        if is_left:
            unmatched_left.append((record_id, day))
        else:
            unmatched_right[day].append(record_id)
    for gap in gaps:
        pending, unmatched_left = unmatched_left, []
        for record_id, day in pending:
            if candidates := [
                (unmatched_right[right_day][0], right_day)
                for right_day in (day - gap, day + gap)
                if unmatched_right.get(right_day)
            ]:
                _, right_day = min(candidates)
                yield record_id, unmatched_right[right_day].popleft(), gap, right_day
            else:
                unmatched_left.append((record_id, day))
