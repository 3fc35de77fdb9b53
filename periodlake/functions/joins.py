"""Joins of large line or record tables with small per-file tables.

A per-file table (one row per landed file) is small next to the lines, but
its size grows with the number of files, so it is broadcast only after its
row count is checked.  Above the bound the join shuffles; the skew-sensitive
steps that follow repartition on (path, block) anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-file rows are narrow (a path, a few numbers, a header); two million of
# them stay well under a few hundred megabytes.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    Meant for materialized per-file tables, whose count is a cheap scan.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
