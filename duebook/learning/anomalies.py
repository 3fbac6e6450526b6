"""Per-client invoice anomaly detection.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). Each invoice feature is
binned, and its surprisal is the log ratio of the count in the client's most frequent bin to the count
in the invoice's bin. The score is the sum of the surprisals. The method is unsupervised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, ln

from duebook.operators.groups import Groups, apply_per_group
from duebook.operators.joins import attach
from duebook.plans.monthly.cases import with_client
from duebook.plans.monthly.invoices import parse_description_fields, repair_dates
from duebook.session import checkpoint
from duebook.settings import DEFAULTS, Settings
from duebook.sources import Source, Sources

# Feature values are rounded and clamped to +/- this offset, which exceeds the log2 of the largest
# possible amount. One extra bin holds nulls.
MAX_BIN_OFFSET = 56
NUM_BINS = 2 * MAX_BIN_OFFSET + 2


def _signed_log2_bucket(value: str) -> str:
    """Map a SQL expression to a signed log2 scale, with roughly one bucket per doubling."""
    return f"asinh({value}) * log2(e())"


FEATURES = {
    "amount": _signed_log2_bucket("invoice_original_capital"),
    "balance": "ceil(2 * try_divide(double(invoice_actual_capital), double(invoice_original_capital)))",
    "due_after_accrual": _signed_log2_bucket(
        "datediff(vencimento_description, competencia_description) div 31"
    ),
    "update_after_accrual": _signed_log2_bucket(
        "floor(datediff(update_date, competencia_description) / 365)"
    ),
    # The import date implied by the days past due cannot be later than the last update.
    "dpd_against_dates": _signed_log2_bucket(
        "greatest(bigint(dpd_invoice) - datediff(update_date, vencimento_description), 0) / 30"
    ),
    "text_length": _signed_log2_bucket("length(description)"),
    "title_length": "length(codigo_titulo) / 2",
    "due_text_length": "length(vencimento_raw) / 2",
    "number_length": "length(invoice_number)",
}


def invoice_anomaly_scores(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each client's invoices by anomaly score on amounts, dates and text, reporting the most anomalous feature.

    Invoices without a known client are scored as one group.
    """
    sources = Sources(spark, source)
    fields = repair_dates(
        parse_description_fields(sources["invoice"], settings.markers)
    )
    features = fields.selectExpr(
        "invoice_id",
        "case_id",
        *(f"rint({expr}) AS {name}" for name, expr in FEATURES.items()),
    )
    invoices = checkpoint(
        with_client(features, sources["collection_case"]).drop("case_known")
    )
    binned = invoices.withColumns(
        {name: _bin_index(name) + i * NUM_BINS for i, name in enumerate(FEATURES)}
    )

    surprisals = {name: f"surprises[{name}]" for name in FEATURES}
    top_feature_clauses = " ".join(
        f"WHEN {surprisal} THEN '{name}'" for name, surprisal in surprisals.items()
    )
    scored = attach(
        binned, _compute_bin_surprisals(binned), "client_id", null_safe=True
    ).selectExpr(
        "client_id",
        "case_id",
        "invoice_id",
        f"{' + '.join(surprisals.values())} AS score",
        f"CASE greatest({', '.join(surprisals.values())}) WHEN 0 THEN NULL {top_feature_clauses} END AS oddest_trait",
    )

    def rank_by_score(clients: Groups) -> DataFrame:
        return clients.number(
            clients.select(scored), "place", [desc("score"), "invoice_id"]
        )

    return apply_per_group(["client_id"], [invoices], rank_by_score)


def _bin_index(feature: str) -> Column:
    return F.expr(
        f"if({feature} IS NULL, {NUM_BINS - 1}, {MAX_BIN_OFFSET} + int(greatest({-MAX_BIN_OFFSET}, least({MAX_BIN_OFFSET}, {feature}))))"
    )


def _compute_bin_surprisals(invoices: DataFrame) -> DataFrame:
    """Return one row per client with a fixed-length array holding the surprisal of every feature bin."""
    counts = (
        invoices.select("client_id", explode(array(*FEATURES)).alias("bin"))
        .groupBy("client_id", "bin")
        .count()
    )
    max_bin_count = F.max("count").over(
        Window.partitionBy("client_id", F.expr(f"bin div {NUM_BINS}"))
    )
    surprisals = counts.repartition("client_id").withColumn(
        "surprise", ln(max_bin_count / col("count"))
    )
    surprisal_by_bin = F.expr("map_from_entries(collect_list(struct(bin, surprise)))")
    clients = surprisals.groupBy("client_id").agg(surprisal_by_bin.alias("by_bin"))
    dense_array_expr = f"transform(sequence(0, {len(FEATURES) * NUM_BINS - 1}), bin -> by_bin[bin]) AS surprises"
    return checkpoint(clients.selectExpr("client_id", dense_array_expr))
