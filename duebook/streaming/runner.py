"""Write a stream to tables with exactly-once semantics.

Spark's checkpoint records the files in each micro-batch and replays an unfinished batch after a
restart. Tables record their last committed batch and skip it on replay. No stream has a watermark,
so late rows are never dropped. Static tables are read as a snapshot from when the job started.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from duebook.session import temporary_defaults, temporary_steps
from duebook.settings import Settings
from duebook.sinks import Table

# State never expires, so keep it on disk in RocksDB and upload only the changelog for each batch.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_micro_batches(
    table: Table,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int | None], object],
    settings: Settings,
) -> DataFrame:
    """Call `process_batch` with each micro-batch of `stream_df` and its ID, then return the contents of `table`.

    The stream stops after processing the files available at startup, unless `settings.poll_every`
    is set. Its checkpoint is stored inside the table's folder, so the two can only be moved or
    dropped together.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            # A replayed batch must still be computed, or Spark's state store would fall behind the table.
            batch_df.write.format("noop").mode("append").save()
        else:
            with temporary_steps(batch_df.sparkSession):
                process_batch(batch_df, batch_id)

    spark = stream_df.sparkSession
    trigger = (
        {"processingTime": settings.poll_every}
        if settings.poll_every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .trigger(**trigger)
    )
    # A query copies the session config at startup, so the original config can be restored right afterwards.
    with temporary_defaults(spark, STATE_DEFAULTS):
        query = writer.option("checkpointLocation", table.log.locate("_stream")).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        process_batch(spark.createDataFrame([], stream_df.schema), None)
    return table.read()
