"""Monthly detail and summary reports, both built from the stored fact table."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
)

from duebook.functions.money import to_money, sum_money
from duebook.operators.numbering import with_row_numbers
from duebook.operators.skew import get_rows_per_task
from duebook.plans.monthly.build import Build
from duebook.settings import DEFAULTS, Settings
from duebook.sinks import Report, Warehouse
from duebook.sinks.text import read_text, write_text_atomically
from duebook.sources import Source

log = logging.getLogger(__name__)

# Report format expected by downstream consumers.
ROWS_PER_FILE = 500
DATE_FORMAT = "dd/MM/yyyy"
TOTAL = "TOTAL"
SUMMARY_HEADERS = {
    "fase": "FASE",
    "qtd_invoices": "QTD INVOICES",
    "valor_pago_total": "VALOR PAGO TOTAL (R$)",
    "commission_rate": "TAXA COMISSÃO",
    "valor_comissao": "VALOR COMISSÃO (R$)",
}
DETAIL_ORDER = ("case_id", "invoice_number")
# The manifest has one JSON line per file across both reports, in reading order.
MANIFEST = "manifest.jsonl"
MANIFEST_SCHEMA = pa.schema(
    {"report": pa.string(), "file_no": pa.int32(), "mes_ref": pa.string()}
    | dict.fromkeys(
        ["first_row", "row_count", "first_case_id", "last_case_id"], pa.int64()
    )
    | {"path": pa.string()}
)


def format_detail_report(fact: DataFrame) -> DataFrame:
    """Cast all fact columns to strings, formatting dates day-first and replacing nulls with empty strings."""

    def to_string_expr(column: str, dtype: str) -> str:
        string_expr = (
            f"date_format({column}, '{DATE_FORMAT}')"
            if dtype == "date"
            else f"CAST({column} AS string)"
        )
        return f"coalesce({string_expr}, '') AS {column}"

    return fact.selectExpr(*(to_string_expr(*field) for field in fact.dtypes))


def summarise_phases(fact: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate rows that earn commission by phase: row count, credited capital, rate and commission.

    Each `group_by` group is summarised separately. A phase takes the rate of its first row in
    detail report order. A total row is appended even if no rows earn commission.
    """
    has_commission = "valor_comissao IS NOT NULL"
    phase_totals = fact.groupBy(*group_by, "fase").agg(
        expr("count(valor_comissao) AS qtd_invoices"),
        sum_money(f"if({has_commission}, payed_capital_proporcional, NULL)").alias(
            "valor_pago_total"
        ),
        expr(
            f"min(struct(case_id, invoice_number, invoice_id, commission_rate)) FILTER (WHERE {has_commission}) AS first"
        ),
        sum_money("valor_comissao").alias("valor_comissao"),
    )
    if not group_by:
        placeholder_row = fact.sparkSession.range(1, numPartitions=1).selectExpr(
            "0L AS qtd_invoices"
        )
        phase_totals = phase_totals.unionByName(
            placeholder_row, allowMissingColumns=True
        )
    summary = phase_totals.groupingSets(
        [[*group_by, "fase"], [*group_by]], *group_by, "fase"
    ).agg(
        expr("grouping(fase) = 1 AS is_total"),
        expr("coalesce(sum(qtd_invoices), 0) AS qtd_invoices"),
        sum_money("valor_pago_total").alias("valor_pago_total"),
        expr(
            "if(grouping(fase) = 1, NULL, min(first.commission_rate)) AS commission_rate"
        ),
        sum_money("valor_comissao").alias("valor_comissao"),
    )
    # There is at most one row per phase, so this window sorts only a few rows.
    line_no = row_number().over(
        Window.partitionBy(*(group_by or [lit(0)])).orderBy("is_total", "fase")
    )
    return summary.filter("is_total OR qtd_invoices > 0").select(
        *group_by,
        line_no.alias("line_no"),
        expr(f"if(is_total, '{TOTAL}', fase) AS fase"),
        *list(SUMMARY_HEADERS)[1:],
    )


def format_summary_report(summary: DataFrame, *kept: str) -> DataFrame:
    """Rename the summary columns to the report headers, passing the `kept` columns through unchanged."""
    return summary.select(
        *kept,
        *(col(column).alias(header) for column, header in SUMMARY_HEADERS.items()),
    )


def publish_detail(
    fact: DataFrame, report: Report, rows_per_file: int = ROWS_PER_FILE
) -> list[dict]:
    """Overwrite the detail report with sorted files and return their metadata.

    Every file except the last has exactly `rows_per_file` rows.
    """
    numbered, total_rows = _number_and_partition_by_file(fact, rows_per_file)
    formatted = format_detail_report(numbered.drop("line"))
    report.publish(
        formatted.toDF(
            *(column.upper().replace("_", " ") for column in formatted.columns)
        ),
        rows_per_file,
    )
    log.info("published %s", report.folder())
    is_file_boundary = (
        f"line % {rows_per_file} IN (0, {rows_per_file - 1}) OR line = {total_rows - 1}"
    )
    case_id_by_line = dict(
        numbered.filter(is_file_boundary).select("line", "case_id").collect()
    )
    row_ranges = [
        (start, min(start + rows_per_file, total_rows))
        for start in range(0, max(total_rows, 1), rows_per_file)
    ]
    return [
        {"first_row": start + 1, "row_count": end - start}
        | {
            "first_case_id": case_id_by_line.get(start),
            "last_case_id": case_id_by_line.get(end - 1),
            "path": path,
        }
        for (start, end), path in zip(row_ranges, report.files(), strict=True)
    ]


def publish_summary(fact: DataFrame, report: Report) -> DataFrame:
    """Overwrite the summary report and return its rows: at most one per phase, plus the total."""
    summary = fact.sparkSession.createDataFrame(
        summarise_phases(fact).toArrow().sort_by("line_no")
    )
    report.publish(format_summary_report(summary).coalesce(1))
    log.info("published %s", report.folder())
    return summary


def detail_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Rebuild the fact table and publish it as a sorted, all-string CSV report in files of `rows_per_file` rows."""
    build = Build(spark, source, settings)
    fact = build.store("commission_fact")
    publish_detail(fact, build.warehouse.report("detail"), rows_per_file)
    return format_detail_report(fact)


def phase_summary_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the fact table and publish invoice count, paid capital, rate and commission per phase, with a total."""
    build = Build(spark, source, settings)
    return publish_summary(
        build.store("commission_fact"), build.warehouse.report("summary")
    )


def publish_reports(
    warehouse: Warehouse, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Publish both reports from the stored fact table, write the manifest, and return row and commission totals."""
    table = warehouse.table("marts", "commission_fact")
    summary_report = warehouse.report("summary")
    fact = table.read()
    month = table.notes().get("month")
    detail_files = publish_detail(fact, warehouse.report("detail"), rows_per_file)
    summary = publish_summary(fact, summary_report)
    summary_files = [
        {"first_row": 1, "row_count": len(summary.collect()), "path": path}
        for path in summary_report.files()
    ]
    manifest = "".join(
        json.dumps(
            {"report": report_name, "file_no": file_no, "mes_ref": month} | file_info
        )
        + "\n"
        for report_name, files in (("detail", detail_files), ("summary", summary_files))
        for file_no, file_info in enumerate(files, start=1)
    )
    write_text_atomically(warehouse.spark, f"{warehouse.reports}/{MANIFEST}", manifest)
    report_rows = (
        lit(sum(file_info["row_count"] for file_info in detail_files))
        .cast("long")
        .alias("report_rows")
    )
    return summary.filter(f"fase = '{TOTAL}'").select(
        report_rows, to_money("valor_comissao").alias("total_commission")
    )


def read_manifest(warehouse: Warehouse) -> DataFrame:
    """Read the file manifest of the last run that successfully published both reports."""
    lines = read_text(warehouse.spark, f"{warehouse.reports}/{MANIFEST}").splitlines()
    return warehouse.spark.createDataFrame(
        pa.Table.from_pylist(list(map(json.loads, lines)), MANIFEST_SCHEMA)
    )


def build_and_publish(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    rows_per_file: int = ROWS_PER_FILE,
    *,
    series: list[Build] | None = None,
) -> DataFrame:
    """Run the monthly pipeline: rebuild every table, publish both reports and return the month's commission.

    Nothing is published unless every table was rebuilt. From Python, runs for several dates can share a `series`.
    """
    build = Build(spark, source, settings)
    build.store_all(series)
    return publish_reports(build.warehouse, rows_per_file).selectExpr(
        f"'{settings.as_of:%m/%Y}' AS mes_ref", "*"
    )


def _number_and_partition_by_file(
    fact: DataFrame, rows_per_file: int
) -> tuple[DataFrame, int]:
    """Return the fact rows in report order with a zero-based `line` number, and the total row count.

    Rows are partitioned so that no output file spans two tasks.
    """
    if rows_per_file < 1:
        raise ValueError("a file must have room for a row")
    rows_per_partition = rows_per_file * ceil(
        get_rows_per_task(fact.sparkSession) / rows_per_file
    )
    if (total_rows := fact.count()) <= rows_per_partition:
        sorted_fact = fact.coalesce(1).sortWithinPartitions(*DETAIL_ORDER)
        return sorted_fact.withColumn("line", monotonically_increasing_id()), total_rows
    numbered, _ = with_row_numbers(fact, "line", DETAIL_ORDER)
    partition_id = expr(f"int(line div {rows_per_partition})")
    return (
        numbered.repartitionById(
            ceil(total_rows / rows_per_partition), partition_id
        ).sortWithinPartitions("line"),
        total_rows,
    )
