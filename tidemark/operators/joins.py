"""Joins against small tables, broadcast only when their size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS, small_rows: int | None = None) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its row count is known to be small.

    ``small_rows`` is that count when the caller has already measured it;
    otherwise it is counted here. Above ``max_rows`` the join is left to
    the planner (a shuffle join, with adaptive execution splitting skewed
    partitions).
    """
    if (small.count() if small_rows is None else small_rows) <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
