"""Built-in column expressions for the business rules.

Everything here is a JVM-side expression, so it stays inside whole-stage
codegen; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"

# The six counters, in the order the counter tables hold them.
COUNTER_COLUMNS = [
    "success_count",
    "cancel_count",
    "upto_500",
    "upto_1000",
    "under_2000",
    "from_2000",
]

# Field names of the counter JSON in exported text lines, paired with ours.
EXPORT_COUNTER_NAMES = [
    ("ordersuccesscounter", "success_count"),
    ("ordercancelcounter", "cancel_count"),
    ("orderbelow500", "upto_500"),
    ("orderbelow1000", "upto_1000"),
    ("orderbelow2000", "under_2000"),
    ("orderabove2000", "from_2000"),
]


def is_success(status: str | Column = "status") -> Column:
    """SUCCESS in any letter case, not trimmed; NULL status gives NULL (not a success)."""
    col = F.col(status) if isinstance(status, str) else status
    return F.upper(col) == F.lit("SUCCESS")


def amount_band(amount: str = "amount") -> Column:
    """Band label of an amount: upto_500, upto_1000, under_2000 or from_2000 (NULL for NULL).

    500 and 1000 fall in the lower band, 2000 in the upper one.
    """
    a = F.col(amount)
    return (
        F.when(a <= 500, "upto_500")
        .when(a <= 1000, "upto_1000")
        .when(a < 2000, "under_2000")
        .when(a >= 2000, "from_2000")
    )


def add_calendar_keys(df: DataFrame, col: str = "event_time") -> DataFrame:
    """UTC day, year, quarter and month of the event time as grouping keys."""
    t = F.col(col)
    return (
        df.withColumn("day", F.to_date(t))
        .withColumn("year", F.year(t))
        .withColumn("quarter", F.quarter(t))
        .withColumn("month", F.month(t))
    )


def counter_aggregates(status: str = "status", amount: str = "amount") -> list[Column]:
    """The six additive counters as aggregate expressions.

    Every row adds one to exactly one status counter; a row with an amount adds
    one to exactly one band: <= 500, (500, 1000], (1000, 2000), >= 2000.
    """
    a = F.col(amount)
    ok = F.coalesce(is_success(status), F.lit(False))
    return [
        F.count_if(ok).alias("success_count"),
        F.count_if(~ok).alias("cancel_count"),
        F.count_if(a <= 500).alias("upto_500"),
        F.count_if((a > 500) & (a <= 1000)).alias("upto_1000"),
        F.count_if((a > 1000) & (a < 2000)).alias("under_2000"),
        F.count_if(a >= 2000).alias("from_2000"),
    ]


def sum_counters() -> list[Column]:
    """Merge partial counter rows (deltas) by adding them up."""
    return [F.sum(c).cast("bigint").alias(c) for c in COUNTER_COLUMNS]


def event_day(col: str = "event_time") -> Column:
    """UTC calendar day of an instant (the session runs in UTC)."""
    return F.to_date(F.col(col))


def year_start(year: int) -> dt.datetime:
    return dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)


def in_year(year: int, col: str = "event_time") -> Column:
    """Instant inside one UTC calendar year, as a range the Parquet scan can push down."""
    c = F.col(col)
    return (c >= F.lit(year_start(year))) & (c < F.lit(year_start(year + 1)))


def to_cents(number: Column) -> Column:
    """Money from the text of a number, rounded half-up once; NULL if it is none or out of range.

    Digits after the third decimal cannot change the result and are cut before the
    conversion, which would round them.
    """
    return F.round(F.regexp_replace(number, r"(\.[0-9]{3})[0-9]+$", "$1").try_cast("decimal(38,10)"), 2).try_cast("decimal(18,2)")


def trim_ws(col: str | Column) -> Column:
    """Strip leading and trailing white space of any kind (spaces, tabs, line ends)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def desc_amount_then(*cols: str) -> list[Column]:
    """Ranking order: amount descending with NULL last, then the given keys ascending."""
    return [F.col("amount").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in cols]


def day_label(col: str = "day") -> Column:
    """dd-MMM-yyyy with an English month abbreviation, e.g. 05-Mar-2016."""
    return F.date_format(F.col(col), "dd-MMM-yyyy")


def cents(col: Column) -> Column:
    """Round half-up to cents as DECIMAL(18,2)."""
    return F.round(col, 2).cast("decimal(18,2)")


def money_sum(col: str = "amount") -> Column:
    """Exact sum of money as DECIMAL(28,2); NULL amounts are skipped, all-NULL gives NULL."""
    return F.sum(F.col(col)).cast("decimal(28,2)")


def evaluation_barrier() -> Column:
    """A cheap non-deterministic column that keeps a projection in place.

    Catalyst pushes a filter below a projection by substituting the
    projected expressions into the filter. For an expensive per-row parse
    (JSON or CSV) referenced by many checks, that would re-run the parse once per
    use. Projecting this column with the parsed values stops the
    substitution, so each row is parsed once and the checks read columns.
    """
    return F.spark_partition_id().alias("_task")


def behind_barrier(col: Column) -> Column:
    """The same value, tied to the barrier column (a task id is never negative).

    A later filter on this column then stops at the barrier projection
    instead of being rewritten onto the raw input.
    """
    return F.when(F.col("_task") >= 0, col)
