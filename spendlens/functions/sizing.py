"""Size checks that guard explicit broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A broadcast side is materialised on every executor; keyword and label maps
# far below this bound cost a few megabytes at most.
MAX_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when `df` has at most `max_rows` rows (counts at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only for a side whose row count was checked."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
