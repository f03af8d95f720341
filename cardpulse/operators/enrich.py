"""Attach bank and gender to the ledger, and the warehouse-style card fan-out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.columns import UNKNOWN, in_year
from cardpulse.operators.dimensions import bank_by_customer, customer_profile

ENRICHED_COLUMNS = [
    "tx_id",
    "customer_id",
    "merchant_id",
    "status",
    "event_time",
    "amount",
    "segment",
    "bank",
    "gender",
]

FANOUT_COLUMNS = [
    "offset_id",
    "tx_id",
    "customer_id",
    "merchant_id",
    "event_time",
    "amount",
    "segment",
    "card_id",
    "bank",
]

# Equivalent SQL pieces (DuckDB): the ledger, current cards, and enrichment.
_LEDGER_CTE = """
ledger AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY offset_id) AS rn
                          FROM txn_log) WHERE rn = 1)"""
_CARDS_CTE = """
cards AS (SELECT customer_id, tbank AS bank, card_id FROM (
    SELECT *, row_number() OVER (PARTITION BY card_id, tbank ORDER BY feed_seq DESC) AS rn
    FROM (SELECT *, regexp_replace(bank, '^\\s+|\\s+$', '', 'g') AS tbank FROM card_feed))
  WHERE rn = 1 AND customer_id IS NOT NULL AND tbank IS NOT NULL AND tbank <> '')"""
_ENRICHED_CTE = """
cbank AS (SELECT customer_id, min(bank) AS bank FROM cards GROUP BY customer_id),
cgender AS (SELECT customer_id, gender FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY feed_seq DESC) AS rn FROM holder_feed)
  WHERE rn = 1),
enriched AS (
  SELECT l.tx_id, l.customer_id, l.merchant_id, l.status, l.event_time, l.amount, l.segment,
         coalesce(b.bank, 'UNKNOWN') AS bank, coalesce(g.gender, 'UNKNOWN') AS gender
  FROM ledger l LEFT JOIN cbank b ON l.customer_id = b.customer_id
  LEFT JOIN cgender g ON l.customer_id = g.customer_id)"""
_FANOUT_CTE = """
fanout AS (SELECT l.offset_id, l.tx_id, l.customer_id, l.merchant_id, l.event_time, l.amount,
                  l.segment, c.card_id, c.bank
           FROM txn_log l JOIN cards c ON l.customer_id = c.customer_id)"""

ENRICHED_WITH = "WITH " + ",".join([_LEDGER_CTE, _CARDS_CTE, _ENRICHED_CTE])
FANOUT_WITH = "WITH " + ",".join([_CARDS_CTE, _FANOUT_CTE])

ENRICH_TRANSACTIONS_SQL = ENRICHED_WITH + "\nSELECT * FROM enriched"
CARD_FANOUT_JOIN_SQL = FANOUT_WITH + "\nSELECT * FROM fanout"
FILTER_ENRICHED_TRANSACTIONS_SQL = (
    ENRICHED_WITH
    + """
SELECT * FROM enriched
WHERE year(event_time AT TIME ZONE 'UTC') = {year} AND bank = '{bank}'"""
)


def enrich_transactions(ledger: DataFrame, card_feed: DataFrame, holder_feed: DataFrame) -> DataFrame:
    """Ledger rows with one bank and one gender each ('UNKNOWN' when missing)."""
    profile = customer_profile(card_feed, holder_feed)
    joined = ledger.join(profile, "customer_id", "left")
    return joined.select(
        *[c for c in ENRICHED_COLUMNS if c not in ("bank", "gender")],
        F.coalesce("bank", F.lit(UNKNOWN)).alias("bank"),
        F.coalesce("gender", F.lit(UNKNOWN)).alias("gender"),
    ).select(*ENRICHED_COLUMNS)


def card_fanout_join(log: DataFrame, card_feed: DataFrame) -> DataFrame:
    """Raw log rows repeated once per current card of their customer (inner join)."""
    cards = bank_by_customer(card_feed)
    return log.join(cards, "customer_id", "inner").select(*FANOUT_COLUMNS)


def filter_enriched_transactions(
    enriched: DataFrame,
    year: int,
    bank: str | None = None,
    merchant_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Rows of one UTC year, optionally one bank and a list of merchants."""
    cond = in_year(year)
    if bank is not None:
        cond = cond & (F.col("bank") == F.lit(bank))
    if merchant_ids is not None:
        ids = list(merchant_ids)
        cond = cond & (F.col("merchant_id").isin(ids) if ids else F.lit(False))
    return enriched.where(cond)
