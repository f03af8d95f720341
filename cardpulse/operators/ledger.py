"""The ledger: one row per transaction id, first arrival wins.

The raw log repeats ids (replayed blocks and re-sends with another payload).
Dedup is one shuffle on tx_id and a per-id sort by arrival position; no id is
ever dropped for nulls or odd values, and later copies never win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.operators.ranking import earliest_per_key

LEDGER_COLUMNS = [
    "offset_id",
    "tx_id",
    "customer_id",
    "merchant_id",
    "status",
    "event_time",
    "received_at",
    "invoice_no",
    "amount",
    "segment",
]

LEDGER_SCHEMA = (
    "offset_id bigint, tx_id bigint, customer_id bigint, merchant_id bigint, status string, event_time timestamp, "
    "received_at timestamp, invoice_no string, amount decimal(18,2), segment string, load_id bigint"
)

# Equivalent SQL for the ledger (DuckDB over txn_log).
DEDUP_TRANSACTIONS_SQL = """
SELECT offset_id, tx_id, customer_id, merchant_id, status, event_time, received_at,
       invoice_no, amount, segment
FROM (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY offset_id) AS rn FROM txn_log)
WHERE rn = 1
"""

# Equivalent SQL for one incremental load: ids first seen at or after the cut.
APPEND_NEW_TRANSACTIONS_SQL = """
WITH stored AS (SELECT DISTINCT tx_id FROM txn_log WHERE offset_id < {cut}),
inc AS (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY offset_id) AS rn
        FROM txn_log WHERE offset_id >= {cut})
SELECT offset_id, tx_id, customer_id, merchant_id, status, event_time, received_at,
       invoice_no, amount, segment
FROM inc WHERE rn = 1 AND tx_id NOT IN (SELECT tx_id FROM stored)
"""


def dedup_transactions(log: DataFrame) -> DataFrame:
    """Ledger rows: per tx_id the row with the smallest offset_id, copied as stored."""
    return earliest_per_key(log.select(*LEDGER_COLUMNS), ["tx_id"], "offset_id")


# Equivalent SQL: ids that were sent with different payloads.
CONFLICTING_TRANSACTIONS_SQL = """
SELECT tx_id, count(DISTINCT offset_id) AS deliveries,
       count(DISTINCT row(customer_id, merchant_id, status, event_time, invoice_no, amount, segment)) AS payloads,
       arg_min(row(status), offset_id)[1] AS first_status, arg_max(row(status), offset_id)[1] AS last_status,
       arg_min(row(amount), offset_id)[1] AS first_amount, arg_max(row(amount), offset_id)[1] AS last_amount,
       arg_min(row(segment), offset_id)[1] AS first_segment, arg_max(row(segment), offset_id)[1] AS last_segment
FROM txn_log GROUP BY tx_id HAVING payloads > 1"""


def conflicting_transactions(log: DataFrame) -> DataFrame:
    """Per transaction id that was sent with different payloads, the first and the last delivery.

    Payloads are compared as stored; a replayed row is the same delivery.
    """
    shown = ["status", "amount", "segment"]
    # One row per id and payload first, so replays and re-sends shrink before they meet.
    payload = ["customer_id", "merchant_id", "status", "event_time", "invoice_no", "amount", "segment"]
    sent = log.select("tx_id", "offset_id", *payload).distinct().groupBy("tx_id", *payload).agg(
        F.count("*").alias("deliveries"), F.min("offset_id").alias("first"), F.max("offset_id").alias("last")
    )
    per_id = sent.groupBy("tx_id").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("payloads"),
        F.min_by(F.struct(*shown), "first").alias("first"),
        F.max_by(F.struct(*shown), "last").alias("last"),
    )
    ends = [F.col(f"{end}.{name}").alias(f"{end}_{name}") for name in shown for end in ("first", "last")]
    return per_id.where("payloads > 1").select("tx_id", "deliveries", "payloads", *ends)


def new_transactions(increment: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """First arrivals of the increment whose tx_id is not stored yet.

    stored_ids needs only a tx_id column. The increment is the right side of the first
    join, so a long history is not shuffled for a small increment.
    """
    first = dedup_transactions(increment)
    again = stored_ids.select("tx_id").join(first.select("tx_id"), "tx_id", "left_semi")
    return first.join(again, "tx_id", "left_anti").select(*LEDGER_COLUMNS)


def append_new_transactions(
    increment: DataFrame, ledger_path: str, load_id: int
) -> DataFrame:
    """Append one increment to a Parquet ledger partitioned by load_id.

    Loads are numbered in arrival order (the smallest offset of the slice is a
    natural number). The anti join reads only loads before this one, and the
    write replaces this load's own partition, so re-running a load, even after
    a crash half-way, leaves exactly one copy of its rows.
    Returns the rows this load stored, read back from the table.
    """
    spark = increment.sparkSession
    try:
        stored = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(F.col("load_id") < load_id).select("tx_id")
    except Exception as exc:  # first load: the table does not exist yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        stored = spark.createDataFrame([], "tx_id bigint")
    fresh = new_transactions(increment, stored).withColumn("load_id", F.lit(load_id))
    (
        fresh.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_id")
        .parquet(ledger_path)
    )
    return read_load(spark, ledger_path, load_id)


def read_load(spark, ledger_path: str, load_id: int) -> DataFrame:
    """Rows one load added to a ledger table."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(F.col("load_id") == load_id).select(*LEDGER_COLUMNS)
