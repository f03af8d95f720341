"""Batch merges of the dimension change feeds into keyed tables (last write wins)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.columns import trim_ws
from cardpulse.operators.ranking import latest_per_key
from cardpulse.sources import keyed_table

CUSTOMER_COLUMNS = [
    "feed_seq", "customer_id", "name", "mobile_number", "gender", "title", "marital_status",
    "birth_date", "email", "address", "state", "country", "pincode", "created_at", "received_at",
]
CARD_COLUMNS = [
    "feed_seq", "card_id", "bank", "customer_id", "card_type", "valid_month", "valid_year",
    "expiry_month", "expiry_year", "card_number", "card_limit", "received_at",
]
MERCHANT_COLUMNS = [
    "feed_seq", "merchant_id", "tax_reg_no", "name", "mobile_number", "started_at", "email",
    "address", "state", "country", "pincode", "description", "long_lat", "received_at",
]

# Per feed: key columns and output columns. Card banks are trimmed before
# keying, so " Harbor Trust" and "Harbor Trust" are one key.
FEEDS = {
    "customer": (["customer_id"], CUSTOMER_COLUMNS),
    "card": (["card_id", "bank"], CARD_COLUMNS),
    "merchant": (["merchant_id"], MERCHANT_COLUMNS),
}

# Equivalent SQL: the latest row per key over the whole feed.
LATEST_CUSTOMERS_SQL = """
SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY feed_seq DESC) AS rn
                    FROM holder_feed) WHERE rn = 1"""
LATEST_CARDS_SQL = """
SELECT {cols} FROM (
  SELECT * REPLACE (regexp_replace(bank, '^\\s+|\\s+$', '', 'g') AS bank),
         row_number() OVER (PARTITION BY card_id, regexp_replace(bank, '^\\s+|\\s+$', '', 'g')
                            ORDER BY feed_seq DESC) AS rn
  FROM card_feed) WHERE rn = 1"""
LATEST_MERCHANTS_SQL = """
SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY feed_seq DESC) AS rn
                    FROM merchant_feed) WHERE rn = 1"""


def prepare_feed(feed: DataFrame, entity: str) -> DataFrame:
    """Feed rows in table column order, card banks trimmed."""
    if entity == "card":
        feed = feed.withColumn("bank", trim_ws("bank"))
    return feed.select(*FEEDS[entity][1])


def latest_rows(feed: DataFrame, entity: str) -> DataFrame:
    """The current row per key of a whole feed, without a stored table."""
    keys, _ = FEEDS[entity]
    return latest_per_key(prepare_feed(feed, entity), keys, "feed_seq")


def merge_feed(spark: SparkSession, table_path: str, changes: DataFrame, entity: str) -> None:
    """Merge feed rows into the keyed table in place; re-running changes nothing."""
    keys, _ = FEEDS[entity]
    keyed_table.merge_latest(spark, table_path, prepare_feed(changes, entity), keys, "feed_seq")


def read_dimension(spark: SparkSession, table_path: str, entity: str) -> DataFrame:
    return keyed_table.read_keyed(spark, table_path, FEEDS[entity][1])


def feed_cut(feed: DataFrame) -> int:
    """A feed_seq three quarters into the feed, splitting it into an old and a new part."""
    lo, hi = feed.agg(F.min("feed_seq"), F.max("feed_seq")).first()
    return int(lo + (hi - lo) * 3 // 4)


def upsert_in_two_steps(
    spark: SparkSession, feed: DataFrame, entity: str, table_path: str, cut: int | None = None
) -> DataFrame:
    """Build the table from rows before the cut, merge the rest, then merge the rest
    again (a re-run), and return the final table."""
    cut = feed_cut(feed) if cut is None else cut
    merge_feed(spark, table_path, feed.where(F.col("feed_seq") < cut), entity)
    newer = feed.where(F.col("feed_seq") >= cut)
    merge_feed(spark, table_path, newer, entity)
    merge_feed(spark, table_path, newer, entity)
    return read_dimension(spark, table_path, entity)
