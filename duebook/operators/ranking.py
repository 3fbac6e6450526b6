"""Top-N ranking within groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from duebook.session import checkpoint


def top_n_per_group(
    df: DataFrame, group_col: str, member_col: str, amount_col: str, n: int
) -> DataFrame:
    """Return each group's top `n` rows by `amount_col`, with their rank (`place`) and the `group_total` of all rows.

    Ties are broken by ascending `member_col`. For `n` up to 1000, Spark applies the limit in each
    partition before the shuffle, so few rows reach the final ranking regardless of group size.
    """
    df = checkpoint(df)
    rank = row_number().over(
        Window.partitionBy(group_col).orderBy(desc(amount_col), member_col)
    )
    totals = df.groupBy(group_col).agg(F.sum(amount_col).alias("group_total"))
    return (
        df.withColumn("place", rank).filter(col("place") <= n).join(totals, group_col)
    )
