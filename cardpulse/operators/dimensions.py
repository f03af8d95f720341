"""Current dimension rows from the change feeds (last write wins).

Cards are keyed by (card_id, trimmed bank): the same card re-sent under
another bank adds a pair rather than replacing the old one. Customers and
merchants are keyed by their id. These tables grow with the data, so they
are joined with shuffles (AQE broadcasts them only when they prove small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.columns import trim_ws
from cardpulse.operators.ranking import latest_per_key

# Equivalent SQL: current card pairs with a customer and a non-empty bank.
BANK_BY_CUSTOMER_SQL = """
WITH t AS (SELECT *, regexp_replace(bank, '^\\s+|\\s+$', '', 'g') AS tbank FROM card_feed),
cur AS (SELECT *, row_number() OVER (PARTITION BY card_id, tbank ORDER BY feed_seq DESC) AS rn FROM t)
SELECT customer_id, tbank AS bank, card_id FROM cur
WHERE rn = 1 AND customer_id IS NOT NULL AND tbank IS NOT NULL AND tbank <> ''
"""


def current_cards(card_feed: DataFrame) -> DataFrame:
    """Latest record per (card_id, trimmed bank), all columns, bank trimmed."""
    trimmed = card_feed.withColumn("bank", trim_ws("bank"))
    return latest_per_key(trimmed, ["card_id", "bank"], "feed_seq")


def bank_by_customer(card_feed: DataFrame) -> DataFrame:
    """Card-to-bank lookup: current pairs with a customer and a non-empty bank."""
    cur = current_cards(card_feed.select("feed_seq", "card_id", "customer_id", "bank"))
    return cur.where(
        F.col("customer_id").isNotNull() & F.col("bank").isNotNull() & (F.col("bank") != "")
    ).select("customer_id", "bank", "card_id")


def customer_bank(cards: DataFrame) -> DataFrame:
    """One bank per customer: the smallest bank name (binary order) of its current cards."""
    return cards.groupBy("customer_id").agg(F.min("bank").alias("bank"))


def customer_gender(holder_feed: DataFrame) -> DataFrame:
    """Gender of the latest customer record, exactly as stored (may be NULL)."""
    cur = latest_per_key(holder_feed.select("feed_seq", "customer_id", "gender"), ["customer_id"], "feed_seq")
    return cur.select("customer_id", "gender")


def customer_profile(card_feed: DataFrame, holder_feed: DataFrame) -> DataFrame:
    """customer_id, bank, gender in one row per customer.

    Joining the ledger to this single table shuffles the ledger once instead
    of once per dimension.
    """
    banks = customer_bank(bank_by_customer(card_feed))
    genders = customer_gender(holder_feed)
    return banks.join(genders, "customer_id", "full_outer")
