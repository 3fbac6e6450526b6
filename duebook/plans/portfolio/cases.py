"""Case-level portfolio metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from duebook.functions.money import sum_money
from duebook.operators.ranking import top_n_per_group
from duebook.plans.monthly.cases import select_cases, aggregate_live_dpd_per_case
from duebook.settings import DEFAULTS, Settings
from duebook.sinks import Warehouse
from duebook.sources import Source, Sources


def case_overview(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise each case for collectors: billed and open amounts, payments, last contact and live days past due.

    Each table is aggregated to one row per case before joining, so join fan-out cannot inflate the totals.
    """
    sources = Sources(spark, source)
    aggregates_by_table = {
        "invoice": [
            count("*").alias("invoices"),
            sum_money("original_capital").alias("billed"),
            sum_money("actual_capital").alias("balance"),
        ],
        "payment": [
            count("*").alias("postings"),
            sum_money("payed_capital").alias("posted"),
            F.max("payment_date").alias("last_payment_date"),
        ],
        "promise": [
            count("*").alias("promises"),
            F.max("contact_date").alias("last_contact_date"),
        ],
    }
    overview = sources["collection_case"].select("case_id", "client_id")
    for table, aggregates in aggregates_by_table.items():
        overview = overview.join(
            sources[table].groupBy("case_id").agg(*aggregates), "case_id", "left"
        )
    live_dpd = aggregate_live_dpd_per_case(
        sources["case_attribute"], settings.attribute_type
    ).select("case_id", "live_dpd")
    zero_fill_columns = (
        "invoices",
        "billed",
        "balance",
        "postings",
        "posted",
        "promises",
    )
    overview = overview.join(live_dpd, "case_id", "left").withColumns(
        {column: expr(f"nvl({column}, 0)") for column in zero_fill_columns}
    )
    return (
        Warehouse(spark, settings)
        .table("marts", "case_overview")
        .replace(overview)
        .read()
    )


def heavy_cases(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    one_in: int = 100,
) -> DataFrame:
    """Find cases with at least 1/`one_in` of a client's invoices, where positional matching is least reliable.

    The counts are exact: at most `one_in` cases per client can reach the threshold, so the top `one_in` include them.
    """
    sources = Sources(spark, source)
    invoice_counts = (
        sources["invoice"].groupBy("case_id").agg(count("*").alias("invoices"))
    )
    cases = invoice_counts.join(
        select_cases(sources, settings.for_all_clients()).select(
            "case_id", "client_id"
        ),
        "case_id",
    )
    heavy_hitters = top_n_per_group(
        cases, "client_id", "case_id", "invoices", one_in
    ).filter(f"{one_in} * invoices >= group_total")
    return heavy_hitters.selectExpr(
        "client_id", "case_id", "invoices", "group_total AS client_invoices"
    )
