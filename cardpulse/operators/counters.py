"""Status and amount-band counters per day, customer and merchant.

Every counter is an additive count, so the aggregate runs map-side first
(partial hash aggregation) and shuffles one row per key per task: the hot
merchant costs one partial row per task, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.columns import COUNTER_COLUMNS, counter_aggregates, event_day

# DuckDB expressions for the six counters, shared by the equivalent SQL below.
COUNTERS_SQL_EXPR = """
CAST(count(*) FILTER (WHERE upper(status) = 'SUCCESS') AS BIGINT) AS success_count,
CAST(count(*) FILTER (WHERE upper(status) IS DISTINCT FROM 'SUCCESS') AS BIGINT) AS cancel_count,
CAST(count(*) FILTER (WHERE amount <= 500) AS BIGINT) AS upto_500,
CAST(count(*) FILTER (WHERE amount > 500 AND amount <= 1000) AS BIGINT) AS upto_1000,
CAST(count(*) FILTER (WHERE amount > 1000 AND amount < 2000) AS BIGINT) AS under_2000,
CAST(count(*) FILTER (WHERE amount >= 2000) AS BIGINT) AS from_2000"""

_DAY = "CAST(event_time AT TIME ZONE 'UTC' AS DATE)"
_LEDGER = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY offset_id) AS rn
          FROM txn_log) WHERE rn = 1)"""

DAILY_COUNTERS_SQL = f"""
SELECT {_DAY} AS day, {COUNTERS_SQL_EXPR}
FROM txn_log WHERE event_time IS NOT NULL GROUP BY 1"""

CUSTOMER_DAILY_COUNTERS_SQL = f"""
SELECT customer_id, {_DAY} AS day, {COUNTERS_SQL_EXPR}
FROM txn_log WHERE event_time IS NOT NULL GROUP BY 1, 2"""

MERCHANT_DAILY_COUNTERS_SQL = f"""
SELECT merchant_id, {_DAY} AS day, {COUNTERS_SQL_EXPR}
FROM txn_log WHERE event_time IS NOT NULL GROUP BY 1, 2"""

CUSTOMER_COUNTERS_SQL = f"""
SELECT customer_id, {COUNTERS_SQL_EXPR} FROM {_LEDGER} GROUP BY 1"""

MERCHANT_COUNTERS_SQL = f"""
SELECT merchant_id, {COUNTERS_SQL_EXPR} FROM {_LEDGER} GROUP BY 1"""

LEDGER_DAILY_COUNTERS_SQL = f"""
SELECT {_DAY} AS day, {COUNTERS_SQL_EXPR}
FROM {_LEDGER} WHERE event_time IS NOT NULL GROUP BY 1"""


def counters_by(df: DataFrame, *keys: str) -> DataFrame:
    """The six counters per key (no key: one row over everything)."""
    return df.groupBy(*keys).agg(*counter_aggregates()).select(*keys, *COUNTER_COLUMNS)


def with_day(df: DataFrame) -> DataFrame:
    """Rows with an event time, plus their UTC day."""
    return df.where(F.col("event_time").isNotNull()).withColumn("day", event_day())


def daily_counters(tx: DataFrame) -> DataFrame:
    """Counters per UTC event day; NULL event times are left out."""
    return counters_by(with_day(tx), "day")


def customer_daily_counters(tx: DataFrame) -> DataFrame:
    """Counters per customer and UTC event day."""
    return counters_by(with_day(tx), "customer_id", "day")


def merchant_daily_counters(tx: DataFrame) -> DataFrame:
    """Counters per merchant and UTC event day."""
    return counters_by(with_day(tx), "merchant_id", "day")


def customer_counters(ledger: DataFrame) -> DataFrame:
    """Lifetime counters per customer; rows without an event time count too."""
    return counters_by(ledger, "customer_id")


def merchant_counters(ledger: DataFrame) -> DataFrame:
    """Lifetime counters per merchant; rows without an event time count too."""
    return counters_by(ledger, "merchant_id")
