"""Match each payment to the set of invoices that it settled.

In a large case, some subset of invoices sums to almost any amount by chance. Common settlement
patterns are therefore matched first, regardless of set size:

- `day`: all of a case's invoices paid on the same day;
- `run`: a prefix of a series, where a series is consecutively imported invoices paid on the same
  day, such as those of one member of a group plan;
- `invoice`: a single invoice.

There are at most two candidate sets per invoice, and any two are either disjoint or nested. Sets are
matched to payments by amount and nearest date; if two nested sets both match, the larger takes
precedence. Candidates are rebuilt from the remaining invoices until no new matches are found.

A subset-sum search then runs over the unmatched invoices in each remaining payment's date window. The
basis is `subset` if exactly one subset matches, `ambiguous` if several do, and `unexplained` only if none
does. Assigning a subset can make another payment's match unique, so this repeats until none is unique.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    expr,
    lit,
    sequence,
    unix_date,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.functions.money import to_cents
from duebook.operators.groups import Groups, apply_per_group
from duebook.operators.joins import attach
from duebook.operators.pairing import match_nearest_by_date
from duebook.operators.subsets import (
    SubsetSumResult,
    solve_subset_sums,
    assign_unique_subsets,
)
from duebook.plans.cash.application import MAX_GAP_DAYS, get_receipts
from duebook.plans.monthly.rollup import PAID_FILTER, build_invoice_rollup
from duebook.session import checkpoint, temporary_steps
from duebook.settings import DEFAULTS, Settings
from duebook.sources import Source, Sources

INVOICE_COLUMNS = ["case_id", "invoice_id", "update_date", "valor_pago"]
DAY_KEYS = ["case_id", "update_date"]
SERIES_KEYS = [*DAY_KEYS, "series"]
AMOUNT_KEYS = ["case_id", "day", "cents"]
MATCH_COLUMNS = ["set_size", "basis", "payment_id"]


def invoice_set_match(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    max_gap_days: int = MAX_GAP_DAYS,
) -> DataFrame:
    """Match each payment to a set of its case's invoices whose paid amounts sum exactly to the payment amount.

    Returns one row per matched payment and invoice, with each invoice appearing at most once. An unmatched
    payment has a single row with basis 'ambiguous' or 'unexplained'.
    """
    sources = Sources(spark, source)
    payments = checkpoint(get_receipts(sources))
    paid_invoices = (
        build_invoice_rollup(sources, settings.for_all_clients(), PAID_FILTER)
        .select(INVOICE_COLUMNS)
        .dropna()
    )
    with temporary_steps(spark) as keep:
        matches = keep(
            reduce(
                DataFrame.unionByName,
                _match_payments(
                    checkpoint(paid_invoices), payments.dropna(), max_gap_days
                ),
            )
        )
    payment_cols = ["id AS payment_id", "day", "cents"]
    explained = attach(
        matches, payments.selectExpr(*payment_cols), "payment_id", "inner"
    )
    unexplained = _exclude_matched_payments(payments, matches).selectExpr(
        "case_id", *payment_cols, "'unexplained' AS basis"
    )
    return explained.unionByName(unexplained, allowMissingColumns=True).selectExpr(
        "case_id",
        "payment_id",
        "day AS payment_date",
        "CAST(cents * 0.01 AS decimal(18,2)) AS payed_capital",
        "if(set_size = 1, 'invoice', basis) AS basis",
        "nvl(set_size, 0) AS set_size",
        "invoice_id",
        "valor_pago",
        "abs(datediff(update_date, day)) AS gap_days",
    )


def _match_payments(
    invoices: DataFrame, payments: DataFrame, max_gap_days: int
) -> list[DataFrame]:
    """Return DataFrames of `INVOICE_COLUMNS` and `MATCH_COLUMNS`, with a row per matched invoice or ambiguous payment."""
    matches = []
    unmatched_invoices = invoices
    unmatched_payments = payments
    while not matches or not matches[-1].isEmpty():
        matches.append(
            checkpoint(
                _match_common_sets(
                    checkpoint(_add_series_stats(unmatched_invoices)),
                    unmatched_payments,
                    max_gap_days,
                )
            )
        )
        unmatched_invoices, unmatched_payments = _get_remaining_candidates(
            unmatched_invoices, unmatched_payments, matches[-1]
        )
    common_matches = reduce(DataFrame.union, matches)
    unmatched_invoices = checkpoint(
        invoices.join(common_matches, "invoice_id", "left_anti")
    )
    unmatched_payments = checkpoint(_exclude_matched_payments(payments, common_matches))
    return [
        *matches,
        _match_subsets(unmatched_invoices, unmatched_payments, max_gap_days),
    ]


def _exclude_matched_payments(payments: DataFrame, matches: DataFrame) -> DataFrame:
    return payments.join(
        matches.selectExpr("payment_id AS id").distinct(), "id", "left_anti"
    )


def _get_remaining_candidates(
    invoices: DataFrame, payments: DataFrame, matches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the unmatched invoices and payments for the next iteration.

    Only cases that appear in `matches` and still have an unmatched payment can produce new matches.
    """
    if matches.isEmpty():
        return invoices.limit(0), payments.limit(0)
    affected_payments = attach(
        payments, matches.select("case_id").distinct(), "case_id", "left_semi"
    )
    unmatched_payments = checkpoint(
        _exclude_matched_payments(affected_payments, matches)
    )
    candidate_invoices = attach(
        invoices,
        unmatched_payments.select("case_id").distinct(),
        "case_id",
        "left_semi",
    )
    return (
        checkpoint(candidate_invoices.join(matches, "invoice_id", "left_anti")),
        unmatched_payments,
    )


def _explode_date_window(day: str, max_gap_days: int) -> Column:
    return explode(sequence(date_sub(day, max_gap_days), date_add(day, max_gap_days)))


def _match_subsets(
    invoices: DataFrame, payments: DataFrame, max_gap_days: int
) -> DataFrame:
    """Return the invoices assigned to a payment as its unique subset, plus the payments that remain ambiguous."""
    invoices = invoices.withColumns(
        {"day": col("update_date"), "cents": to_cents("valor_pago")}
    )
    invoice_counts = invoices.groupBy(AMOUNT_KEYS).count()
    results = checkpoint(
        _search_subsets(invoice_counts, payments, max_gap_days).where("sets > 0")
    )
    assignable_cases = results.where("sets = 1").select("case_id").distinct()
    assignment_inputs = (
        attach(df, assignable_cases, "case_id", "left_semi")
        for df in (invoice_counts, results)
    )
    assignments = checkpoint(_assign_unique_subsets(*assignment_inputs, max_gap_days))
    subsets = attach(
        invoices, assignments.where("set_size > 0"), AMOUNT_KEYS, "inner"
    ).withColumn("basis", lit("subset"))
    unchanged_results = attach(results, assignable_cases, "case_id", "left_anti")
    ambiguous_keys = unchanged_results.select(AMOUNT_KEYS).union(
        assignments.where("set_size = 0").select(AMOUNT_KEYS)
    )
    ambiguous_payments = attach(payments, ambiguous_keys, AMOUNT_KEYS, "left_semi")
    ambiguous_rows = ambiguous_payments.selectExpr(
        "case_id", "id AS payment_id", "'ambiguous' AS basis"
    )
    return subsets.select(*INVOICE_COLUMNS, *MATCH_COLUMNS).unionByName(
        ambiguous_rows, allowMissingColumns=True
    )


def _search_subsets(
    counted: DataFrame, payments: DataFrame, max_gap_days: int
) -> DataFrame:
    """Return the lowest `payment_id` and the `SubsetSumResult` for each case, payment date and amount.

    The solver receives one count per distinct invoice amount in `counted`, up to the day's largest payment.
    Its input size is therefore bounded by the range of amounts, not by the number of invoices or payments.
    """
    first_payments = payments.groupBy(AMOUNT_KEYS).agg(F.min("id").alias("payment_id"))
    daily_targets = first_payments.groupBy("case_id", "day").agg(
        collect_list(array("cents", "payment_id")).alias("targets"),
        F.max("cents").alias("largest"),
    )
    exploded = counted.withColumn("day", _explode_date_window("day", max_gap_days))
    candidates = exploded.join(daily_targets.drop("targets"), ["case_id", "day"]).where(
        "cents <= largest"
    )
    candidate_counts = candidates.groupBy(AMOUNT_KEYS).agg(
        F.sum("count").alias("items")
    )
    daily_counts = candidate_counts.groupBy("case_id", "day").agg(
        collect_list(array("cents", "items")).alias("stock")
    )
    schema = "case_id long, day date, cents long, payment_id long, sets long, amounts array<long>, floor long"

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for case_id, day, amount_counts, targets in zip(*batch.columns):
                payment_ids = dict(targets.as_py())
                for target, result in solve_subset_sums(
                    sorted(amount_counts.as_py()), payment_ids
                ).items():
                    results.append(
                        dict(
                            zip(
                                arrow_schema.names,
                                (case_id, day, target, payment_ids[target], *result),
                            )
                        )
                    )
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    solver_input = daily_counts.join(daily_targets.drop("largest"), ["case_id", "day"])
    # Rows are small but CPU-intensive. Repartition so that Spark does not coalesce them into a single task.
    return solver_input.repartition(
        solver_input.sparkSession.sparkContext.defaultParallelism
    ).mapInArrow(solve_batches, schema)


def _assign_unique_subsets(
    counted: DataFrame, results: DataFrame, max_gap_days: int
) -> DataFrame:
    """Return the `AMOUNT_KEYS` of assigned invoices and, with `set_size` 0, of payments that remain ambiguous.

    Each assignment depends on the previous ones, so a case is processed sequentially in one task. The task
    holds only one count and one result per day and amount, not the individual invoices and payments.
    """
    schema = "case_id long, day int, cents long, payment_id long, set_size long"

    def assign_case_subsets(
        case_key: tuple[pa.Scalar], case_counts: pa.Table, case_results: pa.Table
    ) -> pa.Table:
        item_counts = {
            (day, amount): count
            for _, day, amount, count in zip(*case_counts.to_pydict().values())
        }
        pending, rows = defaultdict(dict), []
        for _, day, target, payment_id, *result in zip(
            *case_results.to_pydict().values()
        ):
            pending[day][target] = payment_id, SubsetSumResult(*result)
        for payment_id, assigned_keys in assign_unique_subsets(
            item_counts, pending, max_gap_days
        ):
            set_size = sum(item_counts[key] for key in assigned_keys)
            rows += [(*key, payment_id, set_size) for key in assigned_keys]
        rows += [
            (day, target, None, 0)
            for day, targets in pending.items()
            for target in targets
        ]
        return pa.table(
            [pa.repeat(case_key[0], len(rows)), *map(list, zip(*rows))],
            schema=arrow_schema,
        )

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    counts_by_case, results_by_case = (
        df.withColumn("day", unix_date("day")).groupBy("case_id")
        for df in (counted, results)
    )
    return (
        counts_by_case.cogroup(results_by_case)
        .applyInArrow(assign_case_subsets, schema)
        .withColumn("day", date_from_unix_date("day"))
    )


def _add_series_stats(invoices: DataFrame) -> DataFrame:
    """Add each invoice's `position` in its case, its `series`, and the count and paid total of its run and day."""

    def add_stats(groups: Groups) -> DataFrame:
        order = ["invoice_id"]
        paid_amount = col("valor_pago")
        with_position = groups.number(groups.select(invoices), "position", order)
        with_day_position = groups.number(
            with_position, "in_day", order, ["update_date"]
        )
        # Gaps and islands: the row number difference is constant across consecutive invoices paid on the same day.
        with_series = with_day_position.withColumn("series", expr("position - in_day"))
        runs = groups.running_sum(
            with_series, order, SERIES_KEYS[1:], run_size=lit(1), run_paid=paid_amount
        )
        return groups.overall(
            runs, ["update_date"], day_size=F.count("*"), day_paid=F.sum(paid_amount)
        )

    return apply_per_group(["case_id"], [invoices], add_stats)


def _match_common_sets(
    invoices: DataFrame, payments: DataFrame, max_gap_days: int
) -> DataFrame:
    """Return the invoices in matched sets, each with the `MATCH_COLUMNS` of its largest matched set.

    `invoices` must include the columns added by `_add_series_stats`.
    """
    # Each set is represented by its last invoice and emitted once, even if two patterns cover the same invoices.
    stack_expr = """stack(3, 0, 'day', day_size, if(in_day = day_size AND run_size < day_size, day_paid, NULL),
                        1, 'run', run_size, run_paid,
                        2, 'invoice', 1L, if(run_size > 1, CAST(valor_pago AS decimal(38,2)), NULL))"""
    candidates = invoices.selectExpr(
        *SERIES_KEYS, "position", f"{stack_expr} AS (kind, basis, set_size, paid)"
    ).where("paid > 0")
    candidates = candidates.withColumns(
        {
            "id": expr("3 * position + kind"),
            "cents": to_cents("paid"),
            "day": col("update_date"),
        }
    )
    pairs = match_nearest_by_date(
        payments, candidates, ["case_id", "cents"], max_gap_days
    )
    with_payment = candidates.join(
        pairs.selectExpr("case_id", "right_id AS id", "left_id AS payment_id"),
        ["case_id", "id"],
    )
    matched_sets = checkpoint(
        with_payment.selectExpr(
            *SERIES_KEYS,
            "position",
            "basis",
            "struct(set_size, basis, payment_id) AS claim",
        )
    )
    for basis, keys in (
        ("day", DAY_KEYS),
        ("run", SERIES_KEYS),
        ("invoice", ["case_id", "position"]),
    ):
        largest_sets = (
            matched_sets.where(col("basis") == basis)
            .groupBy(keys)
            .agg(F.max("claim").alias(f"by_{basis}"))
        )
        invoices = attach(invoices, largest_sets, keys)
    best_match = expr(
        "coalesce(by_day, if(run_size <= by_run.set_size, by_run, NULL), by_invoice)"
    )
    return (
        invoices.withColumn("claim", best_match)
        .where("claim IS NOT NULL")
        .select(*INVOICE_COLUMNS, "claim.*")
    )
