"""Top-k helpers that stay distributed.

A global top-k is a TakeOrderedAndProject (each task keeps its own k, the
driver merges k per task); the 1-based rank is numbered afterwards over the
k survivors only, so no window ever sees more than k rows. A per-group top-k
uses row_number() filtered by rank, which Spark plans as WindowGroupLimit:
each task trims every group to k rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows under a total order, with their 1-based rank."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first k rows of each group under a total order, with their rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= k)


def latest_per_key(df: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    """The row with the largest arrival number per key (last write wins)."""
    w = Window.partitionBy(*keys).orderBy(F.col(seq).desc())
    return df.withColumn("_pos", F.row_number().over(w)).where("_pos = 1").drop("_pos")


def earliest_per_key(df: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    """The row with the smallest arrival number per key (first write wins)."""
    w = Window.partitionBy(*keys).orderBy(F.col(seq).asc())
    return df.withColumn("_pos", F.row_number().over(w)).where("_pos = 1").drop("_pos")
