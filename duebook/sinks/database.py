"""Export warehouse tables to a database over JDBC for SQL-only consumers."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from duebook.sinks.warehouse import Warehouse
from duebook.sources.database import CONNECTIONS

log = logging.getLogger(__name__)

# Truncating preserves the indexes and grants of an existing table.
JDBC_DEFAULTS = {"batchsize": "10000", "truncate": "true"}


def export_tables(
    warehouse: Warehouse,
    jdbc_options: Mapping[str, str],
    tables: Iterable[tuple[str, str]],
    connections: int = CONNECTIONS,
) -> None:
    """Export each `(layer, name)` warehouse table, overwriting the database table `<layer>.<name>`.

    `jdbc_options` is passed to Spark's JDBC writer and must include `url`. Unlike warehouse writes,
    the export is not atomic: readers can see a partially loaded table, and a failed export must be rerun.
    """
    write_options = {**JDBC_DEFAULTS, "numPartitions": str(connections), **jdbc_options}
    table_dfs = {
        f"{layer}.{name}": warehouse.table(layer, name).read() for layer, name in tables
    }
    for name, df in table_dfs.items():
        df.write.save(format="jdbc", mode="overwrite", dbtable=name, **write_options)
        # Verify the row count: a task lost just after committing is retried and inserts duplicates.
        count_df = warehouse.spark.read.load(
            format="jdbc", query=f"SELECT count(*) AS n FROM {name}", **jdbc_options
        )
        if count_df.first()[0] != df.count():
            raise RuntimeError(
                f"{name} does not hold as many rows as were written; export it again"
            )
        log.info("exported %s", name)
