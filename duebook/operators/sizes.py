"""Size estimates for query planning, based on source file sizes and requiring no data scan."""

from __future__ import annotations

from pyspark.sql import DataFrame


def estimate_source_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the source tables of `df`, or a very large value if unknown.

    Spark's estimate for `df` itself is unsuitable: for a join, it multiplies the sizes of both sides.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the source tables of `lookup` fit within the broadcast threshold. Assumes no row fan-out."""
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_source_bytes(lookup) <= threshold
