"""Size-checked broadcasts.

A table is broadcast only after its row count has been measured against a
bound; above the bound the join falls back to a shuffle join.  The table is
persisted first so that measuring it does not compute it twice.
"""
from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
