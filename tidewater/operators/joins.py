"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup side is broadcast.  Lookups here (registries, filtered
# dimension lists, single query rows) are far below it; above it the caller's join falls back
# to a shuffle join that Catalyst/AQE plan.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    Counting costs one small job on an already-small lookup; it proves the bound instead of
    trusting estimates.  When the bound is exceeded the frame is returned unchanged and the
    join becomes a sort-merge or shuffled-hash join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
