"""Test the generic operators against brute-force implementations on skewed data."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, pairwise, zip_longest
from random import Random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from duebook.operators import pairing
from duebook.operators.allocation import apportion, allocate_fifo
from duebook.operators.components import connected_components
from duebook.operators.groups import apply_per_group
from duebook.operators.joins import attach, attach_ranges
from duebook.operators.numbering import with_offsets, with_row_numbers
from duebook.operators.pairing import match_nearest_by_date
from duebook.operators.ranking import top_n_per_group
from duebook.operators.skew import find_hot_keys
from duebook.operators.subsets import (
    solve_subset_sum,
    solve_subset_sums,
    assign_unique_subsets,
)
from duebook.operators.timelines import join_as_of, sum_between
from duebook.session import checkpoint
from tests.brute_force import match_greedily, merge_overlapping
from tests.support import assert_same_rows, create_df, january

CENT = Decimal("0.01")


def generate_skewed_keys(count: int, seed: int = 0) -> list[int | None]:
    return Random(seed).choices(
        [1, None, 2, 3, 4, 5, 6], weights=[8, 7, 1, 1, 1, 1, 1], k=count
    )


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture(scope="module")
def many_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.duebook.rowsPerTask", "100")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_hot_keys_include_null(at_scale):
    df = create_df(at_scale, zip(generate_skewed_keys(300)), "key long")
    hot_keys = find_hot_keys(["key"], [df])
    assert set(hot_keys.values) == {(1,), (None,)}
    assert set(df.select("key", hot_keys.match()).collect()) == {
        (key, key in (1, None)) for key in generate_skewed_keys(300)
    }


@pytest.mark.parametrize("operator", ["join", "window"])
def test_identical_hot_key_rows_are_spread_across_partitions(many_tasks, operator):
    df = many_tasks.range(6000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "'same' AS value"
    )
    if operator == "join":
        result_df = attach(
            df, many_tasks.range(6000).selectExpr("id AS key", "-id AS other"), "key"
        )
    else:
        result_df = apply_per_group(
            ["key"],
            [df],
            lambda groups: groups.number(groups.select(df), "place", ["value"]),
        )
    assert largest_partition_share(result_df) < 0.12


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(at_scale, how):
    df = create_df(
        at_scale, zip(generate_skewed_keys(200), range(200)), "key long, n long"
    ).repartition(6, "n")
    lookup_df = create_df(
        at_scale,
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (9, "e")],
        "key long, found string",
    )
    assert_same_rows(
        attach(df, lookup_df, "key", how), df.join(lookup_df, "key", how).collect()
    )


def test_range_join_matches_brute_force(spark):
    days = [None, -(2**31), -31, -1, 0, 29, 30, 31, 60, 1829, 1830, 5000, 2**31 - 1]
    bounds = [
        (-40, 0),
        (0, 30),
        (0, 30),
        (30, 1829),
        (1830, 2**31 - 1),
        (60, 59),
        (None, 9),
        (9, None),
    ]
    rows = [(owner, day) for owner in (1, 2, None) for day in days]
    ranges_df = create_df(
        spark, [(1, *pair) for pair in bounds], "owner long, low int, high int"
    )

    def find_matching_ranges(owner, day):
        candidates = [
            pair for pair in bounds if owner == 1 and None not in (day, *pair)
        ]
        return [(low, high) for low, high in candidates if low <= day <= high] or [
            (None, None)
        ]

    joined_df = attach_ranges(
        create_df(spark, rows, "owner long, days int"),
        ranges_df,
        "owner",
        "days",
        ("low", "high"),
    )
    assert_same_rows(
        joined_df,
        [(*row, *pair) for row in rows for pair in find_matching_ranges(*row)],
    )


def test_running_sum_and_max(either_plan):
    rng = Random(2)
    rows = [
        (key, n % 2, n, rng.choice([None, -5, n]))
        for n, key in enumerate(generate_skewed_keys(300))
    ]
    df = create_df(either_plan, rows, "key long, part long, n long, value long")

    def add_running_aggregates(groups):
        value = col("value")
        return groups.running(
            groups.select(df), [desc("n")], ["part"], {"total": value}, {"most": value}
        )

    def compute_expected(key, part, n, _):
        values = [
            row[3]
            for row in rows
            if row[:2] == (key, part) and row[2] >= n and row[3] is not None
        ]
        return (sum(values), max(values)) if values else (None, None)

    assert_same_rows(
        apply_per_group(["key"], [df], add_running_aggregates),
        [(*row, *compute_expected(*row)) for row in rows],
    )


def test_top_n_per_group(spark):
    members_df = create_df(
        spark,
        [(1, 1, 5), (1, 2, 9), (1, 3, 5), (2, 4, 1)],
        "team long, member long, points long",
    )
    top_df = top_n_per_group(members_df, "team", "member", "points", 2).select(
        "member", "place", "group_total"
    )
    assert_same_rows(top_df, [(2, 1, 19), (1, 2, 19), (4, 1, 1)])


def test_as_of_join_and_period_sum(either_plan):
    rng = Random(3)
    events = [
        (key, january(rng.randrange(20)), rng.randint(-3, 9))
        for key in generate_skewed_keys(150)
    ]
    periods = {
        (key, january(rng.randrange(20)), january(rng.randrange(20)))
        for key in generate_skewed_keys(80, 1)
        if key
    }
    events_df = create_df(either_plan, events, "key long, day date, amount long")
    periods_df = create_df(either_plan, periods, "key long, first date, last date")

    def get_events(key, start, end):
        return [
            (day, amount)
            for event_key, day, amount in events
            if event_key == key and start <= day <= end
        ]

    event_columns = ["day", "amount"]
    latest_df = apply_per_group(
        ["key"],
        [events_df],
        lambda groups: join_as_of(periods_df, events_df, groups, "last", event_columns),
    )
    assert_same_rows(
        latest_df,
        [
            (*row, *max(get_events(row[0], january(0), row[2]), default=(None, None)))
            for row in periods
        ],
    )
    bounds = ("first", "last")
    sums_df = apply_per_group(
        ["key"],
        [events_df],
        lambda groups: sum_between(
            periods_df, events_df, groups, bounds, "day", "amount"
        ),
    )
    assert_same_rows(
        sums_df,
        [(*row, sum(amount for _, amount in get_events(*row))) for row in periods],
    )


def test_fifo_allocation_matches_cent_by_cent_allocation(either_plan):
    rng = Random(4)
    supplies, demands = (
        [
            (key or 7, n, rng.randint(1, 6) * CENT, january(rng.randrange(5)))
            for n, key in enumerate(keys)
        ]
        for keys in (generate_skewed_keys(90), generate_skewed_keys(80, 1))
    )

    def expand_to_cents(rows, key):
        sorted_rows = sorted(
            (day, n, amount) for row_key, n, amount, day in rows if row_key == key
        )
        return [n for _, n, amount in sorted_rows for _ in range(int(amount / CENT))]

    cents_by_pair = Counter(
        (key, *ids)
        for key in range(8)
        for ids in zip_longest(
            expand_to_cents(supplies, key), expand_to_cents(demands, key)
        )
    )
    schema = "key long, id long, amount decimal(18,2), day date"
    input_dfs = [create_df(either_plan, rows, schema) for rows in (supplies, demands)]
    allocated_df = apply_per_group(
        ["key"], input_dfs, lambda groups: allocate_fifo(*input_dfs, groups)
    )
    assert_same_rows(
        allocated_df,
        [
            (*pair, count * CENT)
            for pair, count in cents_by_pair.items()
            if pair[1] is not None
        ],
    )


def test_apportion_assigns_leftover_cents_to_largest_remainders(spark):
    rows = [(1, n, Decimal("1.00"), Decimal(1)) for n in (3, 1, 2)]
    rows += [(2, 4, CENT, Decimal(1)), (2, 5, CENT, Decimal(2))]
    df = create_df(
        spark, rows, "key long, n long, total decimal(28,2), weight decimal(28,2)"
    )
    shares_df = apply_per_group(
        ["key"], [df], lambda groups: apportion(df, groups, [], "total", "weight", "n")
    )
    assert dict(shares_df.select("n", "share").collect()) == {
        1: 34 * CENT,
        2: 33 * CENT,
        3: 33 * CENT,
        4: 0,
        5: CENT,
    }


def test_nearest_date_pairs_match_brute_force(either_plan):
    rng = Random(5)
    # Use mostly even days on one side and odd days on the other to form long chains of candidate matches.
    left, right = (
        [
            (key, n, january(rng.choice(days)))
            for n, key in enumerate(generate_skewed_keys(70, seed))
        ]
        for seed, days in enumerate([(0, 2, 4, 6, 9), (1, 3, 5, 9, 11)])
    )
    candidates = [
        (abs(a[2] - b[2]).days, a[1], b[1], a[0])
        for a in left
        for b in right
        if a[0] and a[0] == b[0]
    ]
    expected = [
        (key, a, b, gap)
        for gap, a, b, key in match_greedily(
            pair for pair in candidates if pair[0] <= 2
        )
    ]
    input_dfs = [
        create_df(either_plan, rows, "key long, id long, day date")
        for rows in (left, right)
    ]
    assert_same_rows(match_nearest_by_date(*input_dfs, ["key"], 2), expected)


def test_checkpointed_row_count_is_linear_for_hot_key_with_long_date_chain(
    at_scale, monkeypatch
):
    row_counts = []

    def checkpoint_and_count(df: DataFrame, *partition_by: str) -> DataFrame:
        checkpointed_df = checkpoint(df, *partition_by)
        row_counts.append(
            sum(
                pq.read_metadata(urlparse(file).path).num_rows
                for file in checkpointed_df.inputFiles()
            )
        )
        return checkpointed_df

    monkeypatch.setattr(pairing, "checkpoint", checkpoint_and_count)
    rng, size = Random(7), 96
    left, right = (
        [(1, n, january(rng.randrange(side, 20, 2))) for n in range(size)]
        for side in (0, 1)
    )
    candidates = [
        (1, a[1], b[1]) for a in left for b in right if abs(a[2] - b[2]).days == 1
    ]
    input_dfs = [
        create_df(at_scale, rows, "key long, id long, day date")
        for rows in (left, right)
    ]
    assert_same_rows(
        match_nearest_by_date(*input_dfs, ["key"], 1).select(
            "gap", "left_id", "right_id"
        ),
        match_greedily(candidates),
    )
    # Input rows and matched pairs are each written twice. Each page adds only one row per day.
    assert sum(row_counts) < 8 * size


@pytest.mark.parametrize("unit", [1, 10**12 + 1])
def test_subset_sum_matches_brute_force(unit):
    rng = Random(8)
    for _ in range(400):
        amounts = [
            rng.randint(1, 12) * rng.choice([1, unit]) for _ in range(rng.randrange(8))
        ]
        target = (
            sum(rng.sample(amounts, len(amounts) // 2)) + rng.choice([0, 0, 1]) or 1
        )
        subsets = [
            subset
            for size in range(8)
            for subset in combinations(amounts, size)
            if sum(subset) == target
        ]
        solution_count, solution = solve_subset_sum(
            sorted(Counter(amounts).items()), target
        )
        assert solution_count == min(len(subsets), 2) and set(solution) == set(
            subsets[0] if solution_count == 1 else []
        )


def test_batched_subset_sum_matches_per_target_search():
    rng = Random(7)
    for _ in range(500):
        amount_counts = sorted(
            Counter(
                rng.randint(1, rng.choice([6, 40])) for _ in range(rng.randrange(10))
            ).items()
        )
        targets = rng.sample(range(1, 90), 8)
        actual = {
            target: result[:2]
            for target, result in solve_subset_sums(amount_counts, targets).items()
        }
        assert actual == {
            target: solve_subset_sum(amount_counts, target) for target in targets
        }


@pytest.mark.parametrize("largest", [30, 300, 3000])
def test_unique_subset_assignment_matches_full_recompute_after_each_pass(largest):
    def count_amounts_near(items: dict, day: int) -> list[tuple[int, int]]:
        return sorted(
            Counter(
                amount
                for item_day, amount in Counter(items).elements()
                if abs(item_day - day) <= 2
            ).items()
        )

    for rng in map(Random, range(20)):
        items = Counter((rng.randrange(20), rng.randint(1, largest)) for _ in range(60))
        targets = dict(
            enumerate(
                {(rng.randrange(20), rng.randint(1, 2 * largest)) for _ in range(60)}
            )
        )
        available, pending, expected, claims = dict(items), dict(targets), {}, None
        while claims != {}:
            results = {
                target_id: solve_subset_sum(count_amounts_near(available, day), target)
                for target_id, (day, target) in pending.items()
            }
            claims = {
                target_id: {
                    (day, amount)
                    for day, amount in available
                    if amount in amounts and abs(day - pending[target_id][0]) < 3
                }
                for target_id, (solution_count, amounts) in results.items()
                if solution_count == 1
            }
            for target_id, keys in claims.items():
                if all(
                    keys.isdisjoint(claims[other_id])
                    for other_id in claims
                    if other_id < target_id
                ):
                    expected[target_id], available = keys, {
                        key: available[key] for key in available.keys() - keys
                    }
                    del pending[target_id]
        results_by_day = defaultdict(dict)
        for target_id, (day, target) in targets.items():
            results_by_day[day][target] = (
                target_id,
                solve_subset_sums(count_amounts_near(items, day), [target])[target],
            )
        assert {
            target_id: set(keys)
            for target_id, keys in assign_unique_subsets(items, results_by_day, 2)
        } == expected
        ambiguous_ids = {
            target_id
            for day_results in results_by_day.values()
            for target_id, _ in day_results.values()
        }
        assert ambiguous_ids == {
            target_id
            for target_id, (solution_count, _) in results.items()
            if solution_count > 1
        }


def test_row_numbers_and_offsets_follow_global_order_with_many_ties(many_tasks):
    keys = generate_skewed_keys(400)
    df = create_df(many_tasks, zip(keys), "part long")
    sorted_keys = sorted(keys, key=lambda key: key or 0)
    numbered_df, count = with_row_numbers(df, "number", ["part"])
    offsets_df, total = with_offsets(df, "start", ["part"], lit(2))
    assert (count, total) == (400, 800)
    assert_same_rows(numbered_df, zip(sorted_keys, range(400)))
    assert_same_rows(offsets_df, zip(sorted_keys, range(0, 800, 2)))


def test_connected_components_of_long_chain_star_and_random_edges(either_plan):
    rng = Random(6)
    edges = [
        *pairwise(rng.sample(range(-100, 100), 120)),
        *((1000, n) for n in range(1000, 1040)),
    ]
    edges += [
        (rng.randrange(2000, 2080), rng.randrange(2000, 2080)) for _ in range(30)
    ] + [(2**63 - 1, -(2**63))]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        create_df(either_plan, edges, "a long, b long")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, merge_overlapping(edges))
    )
