"""Ad-hoc warehouse queries over the raw log and the card fan-out.

These read the log without dedup and, for the bank queries, repeat each row
once per current card of its customer, so their totals differ from the
rollup reports when ids repeat or customers hold several cards.
Every top-n is a bounded TakeOrderedAndProject.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.columns import desc_amount_then, in_year, money_sum
from cardpulse.operators.enrich import FANOUT_WITH
from cardpulse.operators.ranking import top_k

_YEAR_FILTER = "event_time IS NOT NULL AND year(event_time AT TIME ZONE 'UTC') = {year}"
_MONTH = "CAST(month(event_time AT TIME ZONE 'UTC') AS INTEGER)"

# Equivalent SQL (DuckDB); {bank}, {n}, {year} are parameters.
BANK_CARD_TOTALS_SQL = (
    FANOUT_WITH
    + """
SELECT bank, CAST(sum(amount) AS DECIMAL(28,2)) AS amount, CAST(count(*) AS BIGINT) AS order_count
FROM fanout GROUP BY bank ORDER BY bank"""
)
DISTINCT_BANK_MERCHANT_AMOUNTS_SQL = (
    FANOUT_WITH + "\nSELECT DISTINCT bank, merchant_id, amount FROM fanout"
)
BANK_TOP_INVOICES_SUM_SQL = (
    FANOUT_WITH
    + """,
t AS (SELECT amount FROM fanout WHERE bank = '{bank}' AND amount IS NOT NULL ORDER BY amount DESC LIMIT {n})
SELECT '{bank}' AS bank, CAST(sum(amount) AS DECIMAL(28,2)) AS amount FROM t HAVING count(*) > 0"""
)
BANK_TOP_TRANSACTIONS_SQL = (
    FANOUT_WITH
    + """,
d AS (SELECT DISTINCT bank, amount, tx_id FROM fanout WHERE bank = '{bank}' AND amount IS NOT NULL)
SELECT bank, amount, tx_id, CAST(row_number() OVER (ORDER BY amount DESC, tx_id) AS INTEGER) AS rank
FROM d QUALIFY rank <= {n}"""
)
BANK_TOP_AMOUNTS_SQL = (
    FANOUT_WITH
    + """,
d AS (SELECT DISTINCT bank, amount FROM fanout WHERE bank = '{bank}' AND amount IS NOT NULL)
SELECT bank, amount, CAST(row_number() OVER (ORDER BY amount DESC) AS INTEGER) AS rank
FROM d QUALIFY rank <= {n}"""
)
BANK_TOP_TRANSACTIONS_SUMMARY_SQL = (
    FANOUT_WITH
    + """,
g AS (SELECT merchant_id, amount, tx_id, sum(amount) AS group_sum FROM fanout
      WHERE bank = '{bank}' AND amount IS NOT NULL GROUP BY merchant_id, amount, tx_id
      ORDER BY amount DESC, tx_id, merchant_id LIMIT {n})
SELECT '{bank}' AS bank, CAST(sum(g.group_sum) AS DECIMAL(28,2)) AS amount, CAST(count(*) AS BIGINT) AS order_count
FROM g JOIN txn_log l ON g.tx_id = l.tx_id HAVING count(*) > 0"""
)
BANK_SMALLEST_MERCHANTS_TOTALS_SQL = (
    FANOUT_WITH
    + """,
m AS (SELECT merchant_id, sum(amount) AS amount, count(*) AS order_count FROM fanout
      WHERE bank = '{bank}' GROUP BY merchant_id ORDER BY amount ASC NULLS LAST, merchant_id LIMIT {n})
SELECT CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, CAST(sum(order_count) AS BIGINT) AS total_order_count
FROM m"""
)
BANK_TOP_MERCHANT_IDS_SQL = (
    FANOUT_WITH
    + """,
m AS (SELECT merchant_id, sum(amount) AS amount FROM fanout WHERE bank = '{bank}' GROUP BY merchant_id)
SELECT merchant_id, CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, merchant_id) AS INTEGER) AS rank
FROM m QUALIFY rank <= {n}"""
)
TOP_SEGMENTS_RAW_SQL = f"""
WITH t AS (SELECT segment, sum(amount) AS amount FROM txn_log WHERE {_YEAR_FILTER} GROUP BY segment)
SELECT segment, CAST(amount AS DECIMAL(28,2)) AS amount,
       CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, segment NULLS FIRST) AS INTEGER) AS rank
FROM t QUALIFY rank <= {{k}}"""
TOP_MERCHANT_MONTHS_SQL = f"""
WITH t AS (SELECT merchant_id, {_MONTH} AS month, sum(amount) AS amount, count(*) AS order_count
           FROM txn_log WHERE {_YEAR_FILTER} GROUP BY ALL)
SELECT merchant_id, month, CAST(amount AS DECIMAL(28,2)) AS amount, CAST(order_count AS BIGINT) AS order_count,
       CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, merchant_id, month) AS INTEGER) AS rank
FROM t QUALIFY rank <= {{k}}"""
TOP_MERCHANTS_RAW_SQL = f"""
WITH t AS (SELECT merchant_id, sum(amount) AS amount FROM txn_log WHERE {_YEAR_FILTER} GROUP BY merchant_id)
SELECT merchant_id, CAST(amount AS DECIMAL(28,2)) AS amount,
       CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, merchant_id) AS INTEGER) AS rank
FROM t QUALIFY rank <= {{k}}"""
TOP_MERCHANT_SEGMENT_MONTHS_SQL = f"""
WITH mt AS (SELECT merchant_id, sum(amount) AS amount FROM txn_log WHERE {_YEAR_FILTER} GROUP BY merchant_id),
top AS (SELECT merchant_id FROM mt QUALIFY row_number() OVER (ORDER BY amount DESC NULLS LAST, merchant_id) <= 5),
t AS (SELECT merchant_id, segment, {_MONTH} AS month, sum(amount) AS amount, count(*) AS order_count
      FROM txn_log WHERE {_YEAR_FILTER} AND merchant_id IN (SELECT merchant_id FROM top) GROUP BY ALL)
SELECT merchant_id, segment, month, CAST(amount AS DECIMAL(28,2)) AS amount,
       CAST(order_count AS BIGINT) AS order_count,
       CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, merchant_id, segment NULLS FIRST, month)
            AS INTEGER) AS rank
FROM t QUALIFY rank <= {{k}}"""


def _bank_rows(fanout: DataFrame, bank: str) -> DataFrame:
    return fanout.where(F.col("bank") == F.lit(bank))


def _card_sums(log: DataFrame, cards: DataFrame, by: list[str]) -> DataFrame:
    """Value and count per bank (and merchant) of the log joined to every card of its customer.

    The log is summed per customer first, so the join meets sums instead of payments.
    """
    totals = [F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("order_count")]
    per_customer = log.groupBy("customer_id", *[c for c in by if c != "bank"]).agg(*totals)
    return (
        per_customer.join(cards.select("customer_id", "bank"), "customer_id")
        .groupBy(*by)
        .agg(money_sum().alias("amount"), F.sum("order_count").cast("bigint").alias("order_count"))
    )


def bank_card_totals(log: DataFrame, cards: DataFrame) -> DataFrame:
    """All-time value and row count per bank over the log joined to every card, sorted by bank."""
    return _card_sums(log, cards, ["bank"]).orderBy("bank")


def distinct_bank_merchant_amounts(fanout: DataFrame) -> DataFrame:
    """Distinct (bank, merchant, single amount) triples, in no order."""
    return fanout.select("bank", "merchant_id", "amount").distinct()


def bank_top_invoices_sum(fanout: DataFrame, bank: str, n: int = 10) -> DataFrame:
    """Sum of one bank's n largest fan-out amounts; no row when the bank has none."""
    rows = _bank_rows(fanout, bank).where(F.col("amount").isNotNull())
    head = rows.select("bank", "amount").orderBy(F.col("amount").desc()).limit(n)
    return head.groupBy("bank").agg(F.sum("amount").alias("amount"))


def bank_top_transactions(fanout: DataFrame, bank: str, n: int = 10) -> DataFrame:
    """One bank's n largest distinct (amount, tx_id) pairs."""
    rows = _bank_rows(fanout, bank).where(F.col("amount").isNotNull())
    distinct = rows.select("bank", "amount", "tx_id").distinct()
    return top_k(distinct, [F.col("amount").desc(), F.col("tx_id").asc()], n)


def bank_top_amounts(fanout: DataFrame, bank: str, n: int = 10) -> DataFrame:
    """One bank's n largest distinct amounts."""
    rows = _bank_rows(fanout, bank).where(F.col("amount").isNotNull())
    distinct = rows.select("bank", "amount").distinct()
    return top_k(distinct, [F.col("amount").desc()], n)


def bank_top_transactions_summary(fanout: DataFrame, log: DataFrame, bank: str, n: int = 10) -> DataFrame:
    """Sum and count after pairing one bank's n largest (merchant, amount, id) groups
    with every raw log row of the same id."""
    rows = _bank_rows(fanout, bank).where(F.col("amount").isNotNull())
    groups = rows.groupBy("merchant_id", "amount", "tx_id").agg(F.sum("amount").alias("group_sum"))
    head = groups.orderBy(F.col("amount").desc(), "tx_id", "merchant_id").limit(n)
    pairs = log.select("tx_id").join(head.select("tx_id", "group_sum"), "tx_id")
    return pairs.groupBy(F.lit(bank).alias("bank")).agg(
        money_sum("group_sum").alias("amount"), F.count(F.lit(1)).alias("order_count")
    )


def bank_smallest_merchants_totals(
    log: DataFrame, cards: DataFrame, bank: str, n: int = 10, ascending: bool = True
) -> DataFrame:
    """Combined value and count of one bank's n smallest (or largest) merchants."""
    per_merchant = _card_sums(log, _bank_rows(cards, bank), ["merchant_id"])
    amount = F.col("amount").asc_nulls_last() if ascending else F.col("amount").desc_nulls_last()
    head = per_merchant.orderBy(amount, "merchant_id").limit(n)
    return head.agg(
        money_sum().alias("total_amount"), F.sum("order_count").cast("bigint").alias("total_order_count")
    )


def bank_top_merchant_ids(log: DataFrame, cards: DataFrame, bank: str, n: int = 10) -> DataFrame:
    """One bank's n highest merchants by summed fan-out value."""
    per_merchant = _card_sums(log, _bank_rows(cards, bank), ["merchant_id"])
    return top_k(per_merchant, desc_amount_then("merchant_id"), n).select("merchant_id", "rank")


def _year_rows(log: DataFrame, year: int) -> DataFrame:
    return log.where(in_year(year)).withColumn("month", F.month("event_time"))


def top_segments_raw(log: DataFrame, year: int, n: int = 5) -> DataFrame:
    """Segments (exactly as stored) with the highest value in one year."""
    per_segment = _year_rows(log, year).groupBy("segment").agg(F.sum("amount").alias("amount"))
    return top_k(per_segment, desc_amount_then("segment"), n)


def top_merchant_months(log: DataFrame, year: int, n: int = 5) -> DataFrame:
    """The n best merchant-months of one year overall."""
    per = (
        _year_rows(log, year)
        .groupBy("merchant_id", "month")
        .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("order_count"))
    )
    return top_k(per, desc_amount_then("merchant_id", "month"), n)


def top_merchants_raw(log: DataFrame, year: int, n: int = 5) -> DataFrame:
    """Highest merchants of one year, straight from the raw log."""
    per = _year_rows(log, year).groupBy("merchant_id").agg(F.sum("amount").alias("amount"))
    return top_k(per, desc_amount_then("merchant_id"), n)


def top_merchant_segment_months(
    log: DataFrame, year: int, n: int = 5, merchants: Sequence[int] | DataFrame | None = None
) -> DataFrame:
    """The n best merchant-segment-months of one year among the given merchants
    (default: the year's five top raw-log merchants)."""
    if merchants is None:
        merchants = top_merchants_raw(log, year, 5).select("merchant_id")
    rows = _year_rows(log, year)
    if isinstance(merchants, DataFrame):
        rows = rows.join(merchants.select("merchant_id"), "merchant_id", "left_semi")
    else:
        ids = list(merchants)
        rows = rows.where(F.col("merchant_id").isin(ids) if ids else F.lit(False))
    per = rows.groupBy("merchant_id", "segment", "month").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("order_count")
    )
    return top_k(per, desc_amount_then("merchant_id", "segment", "month"), n)
