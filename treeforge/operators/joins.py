"""Joins against model-sized lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast; beyond it the join
# shuffles both sides and adaptive execution splits hot keys.
BROADCAST_ROWS = 1_000_000


def lookup_side(small: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcast when its row count is within the bound."""
    return F.broadcast(small) if small.count() <= max_rows else small
