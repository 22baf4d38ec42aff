"""Size-checked broadcast hints.

A broadcast copies a table to every executor, so it is only safe for a table
whose size is bounded. The tables broadcast here are bounded by construction
(one row per calendar day, one row per quota slot, ...), and the hint is still
given only after counting at most ``max_rows + 1`` of their rows. A table over
the limit is joined the ordinary way, which at scale is a sort-merge join
that adaptive execution may still turn into a broadcast after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 1_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows, else unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
