"""Join strategy for tables whose size is only known once they are computed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a few numbers each: some tens of megabytes.
BROADCAST_ROWS = 1_000_000


def small_side(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """The rows, marked for broadcasting if a count proves them few; larger ones are shuffled.

    For narrow tables that are already stored, as they are counted here.
    """
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows
