"""Completeness and referential integrity checks for the source tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnotnull, lit, when

from duebook.functions.documents import document_type, validate_document_number
from duebook.plans.monthly.cases import with_person
from duebook.settings import DEFAULTS, Settings
from duebook.sources import BUILD_SOURCES, Source, Sources

# Maps (parent table, key) to the child tables that reference it through a column of the same name.
FOREIGN_KEYS = {
    ("collection_case", "case_id"): ("invoice", "case_attribute", "payment", "promise"),
    ("debtor", "debtor_id"): ("collection_case",),
    ("persons", "persons_id"): ("debtor",),
    ("commission_by_dpd", "client_id"): ("collection_case",),
}


def source_load_check(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the eight source schemas, and count total rows, distinct rows and rows with nulls per table."""
    sources = Sources(spark, source).validate()

    def profile_table(table: str) -> DataFrame:
        df = sources[table]
        has_null = " OR ".join(f"{column} IS NULL" for column in df.columns)
        # Unique IDs imply distinct rows, which avoids shuffling the description column.
        if (
            table == "invoice"
            and df.groupBy("invoice_id").count().filter("count > 1").isEmpty()
        ):
            row_counts = df.selectExpr("*", "1L AS count")
        else:
            row_counts = df.groupBy(df.columns).count()
        return row_counts.selectExpr(
            f"'{table}' AS table_name",
            "nvl(sum(count), 0) AS row_count",
            "count(*) AS distinct_rows",
            f"nvl(sum(count) FILTER (WHERE {has_null}), 0) AS rows_with_null",
        )

    return _union(map(profile_table, BUILD_SOURCES))


def orphan_references(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List orphaned foreign keys, whose rows the commission run drops or leaves with empty values."""
    sources = Sources(spark, source)

    def find_orphans(parent_table: str, key: str) -> DataFrame:
        child_tables = FOREIGN_KEYS[parent_table, key]
        child_keys = _union(
            sources[name].select(lit(i).alias("link"), key)
            for i, name in enumerate(child_tables)
        )
        key_counts = child_keys.groupBy("link", col(key).alias("missing_id")).agg(
            count("*").alias("referring_rows")
        )
        orphans = key_counts.join(
            sources[parent_table].select(key),
            col("missing_id") == col(key),
            "left_anti",
        )
        return orphans.withColumn(
            "link", lit([f"{name}.{key}" for name in child_tables])[col("link")]
        )

    return _union(find_orphans(*parent) for parent in FOREIGN_KEYS)


def document_quality(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count cases and persons by client, tax number validity and document type, which even invalid numbers get."""
    sources = Sources(spark, source)
    has_person = isnotnull("persons_id")
    cases = with_person(
        sources["collection_case"], sources["debtor"], sources["persons"]
    )
    return cases.groupBy(
        "client_id",
        when(has_person, validate_document_number("persons_born_number"))
        .otherwise("no_person")
        .alias("verdict"),
        when(has_person, document_type("persons_born_number")).alias("documento_tipo"),
    ).agg(expr("count(*) AS cases"), expr("count(DISTINCT persons_id) AS persons"))


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
