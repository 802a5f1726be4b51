"""Broadcasting a join side only after measuring it.

A broadcast side is copied to every task, so it must have a proven size bound.
The side is persisted and counted; it gets a broadcast hint only when its rows
times an estimated row width fit the byte budget. Otherwise the join stays a
shuffled join.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side broadcast to every task.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_within_bound(df: DataFrame, bound_rows: int, row_bytes: int,
                           budget_bytes: int = DEFAULT_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Broadcast hint when a proven upper bound on ``df``'s rows (for example
    the row count of the source it aggregates) fits the budget; nothing is
    computed to decide."""
    if bound_rows * max(row_bytes, 1) <= budget_bytes:
        return F.broadcast(df), True
    return df, False


def broadcast_if_small(df: DataFrame, row_bytes: int,
                       budget_bytes: int = DEFAULT_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """``df`` persisted and counted, with a broadcast hint when it fits the
    budget; also tells whether it was hinted."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    rows = df.count()
    if rows * max(row_bytes, 1) <= budget_bytes:
        return F.broadcast(df), True
    return df, False


def checked_broadcast(df: DataFrame, row_bytes: int,
                      budget_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its measured size fits ``budget_bytes``.

    The frame is persisted before counting so the count and the join read the
    same computed rows.
    """
    return broadcast_if_small(df, row_bytes, budget_bytes)[0]
