"""Monthly commission reports for management and audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from duebook.functions.money import to_money, sum_money, safe_divide
from duebook.operators.groups import Groups, apply_per_group
from duebook.operators.ranking import top_n_per_group
from duebook.plans.monthly.cases import select_cases, classify_debtors
from duebook.plans.monthly.fact import build_priced_invoices
from duebook.session import checkpoint
from duebook.settings import DEFAULTS, Settings
from duebook.sources import Source, Sources


def commission_cube(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a cube of credited capital and commission by client, phase, debtor type and payment status.

    `left_out` is the grouping id: a bitmask of rolled-up dimensions, with values 8, 4, 2 and 1 in that order.
    A case has one client and one debtor type, so only the other two dimensions are cubed per case. This
    makes case counts additive and avoids shuffling 16 copies of the fact table.
    """
    sources = Sources(spark, source)
    settings = settings.for_all_clients()
    invoice_dims = ["fase", "status_pagamento"]
    case_dims = ["client_id", "documento_tipo"]
    measures = {
        "fact_rows": F.sum("fact_rows"),
        "cases": F.sum("cases"),
        "credited": sum_money("credited"),
        "commission": sum_money("commission"),
    }
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]

    case_cube = _cube(
        build_priced_invoices(sources, settings),
        ["client_id", "case_id"],
        *invoice_dims,
    ).agg(
        expr("4 * grouping(fase) + grouping(status_pagamento) AS left_out"),
        expr("count(*) AS fact_rows"),
        expr("1L AS cases"),
        expr("sum(payed_capital_proporcional) AS credited"),
        expr("sum(valor_comissao) AS commission"),
    )
    debtors = classify_debtors(
        select_cases(sources, settings), sources["debtor"], sources["persons"]
    )
    preaggregated = (
        case_cube.join(debtors, "case_id", "left")
        .groupBy("left_out", *invoice_dims, *case_dims)
        .agg(*agg_exprs)
    )
    cube = _cube(preaggregated, ["left_out", *invoice_dims], *case_dims).agg(
        expr("8 * grouping(client_id) + 2 * grouping(documento_tipo) AS also_left_out"),
        *agg_exprs,
    )
    return cube.selectExpr(
        "left_out + also_left_out AS left_out",
        "client_id",
        "fase",
        "documento_tipo",
        "status_pagamento",
        *measures,
    )


def top_commission_cases(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, places: int = 20
) -> DataFrame:
    """Rank each client's top cases by monthly commission, with individual and cumulative shares.

    Shares are relative to the client's total over all cases with positive commission.
    """
    top_cases = top_n_per_group(
        _aggregate_positive_commission(Sources(spark, source), settings, "case_id"),
        "client_id",
        "case_id",
        "commission",
        places,
    )
    ranked = top_cases.withColumn(
        "so_far",
        F.sum("commission").over(Window.partitionBy("client_id").orderBy("place")),
    )
    return ranked.select(
        "client_id",
        "place",
        "case_id",
        "commission",
        safe_divide("commission", "group_total").alias("share"),
        safe_divide("so_far", "group_total").alias("running_share"),
    )


def commission_audit_sample(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    points: int = 100,
) -> DataFrame:
    """Select a deterministic audit sample of each client's invoices, weighted by commission billed.

    Uses monetary unit sampling: cumulative commission, ordered by invoice id, is divided into `points`
    equal intervals, and the invoice containing the midpoint of each interval is selected.
    """
    invoices = checkpoint(
        _aggregate_positive_commission(
            Sources(spark, source), settings, "case_id", "invoice_id"
        )
    )

    def add_commission_totals(groups: Groups) -> DataFrame:
        running_totals = groups.running_sum(
            groups.select(invoices), ["invoice_id"], so_far=col("commission")
        )
        return groups.overall(running_totals, total=F.sum("commission"))

    def count_points_up_to(amount_expr: str) -> str:
        return f"({2 * points} * ({amount_expr}) + total) div (2 * total)"

    hits = expr(
        f"int({count_points_up_to('so_far')} - {count_points_up_to('so_far - commission')}) AS hits"
    )
    return (
        apply_per_group(["client_id"], [invoices], add_commission_totals)
        .select(*invoices.columns, hits)
        .filter("hits > 0")
    )


def _aggregate_positive_commission(
    sources: Sources, settings: Settings, *group_cols: str
) -> DataFrame:
    """Sum commission for all clients by `client_id` and `group_cols`, keeping only positive totals."""
    priced = build_priced_invoices(
        sources, settings.for_all_clients(), matched_only=True
    )
    totals = priced.groupBy("client_id", *group_cols).agg(
        to_money("sum(valor_comissao)").alias("commission")
    )
    return totals.filter("commission > 0")


def _cube(df: DataFrame, keys: list[str], dim_a: str, dim_b: str) -> GroupedData:
    """Build a partial cube over `dim_a` and `dim_b`, including `keys` in every grouping set."""
    return df.groupingSets(
        [[*keys, dim_a, dim_b], [*keys, dim_a], [*keys, dim_b], keys],
        *keys,
        dim_a,
        dim_b,
    )
