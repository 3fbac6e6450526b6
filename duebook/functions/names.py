"""Collision-free names for temporary columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
