"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gapstar.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
