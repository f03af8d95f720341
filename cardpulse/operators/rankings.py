"""Yearly totals and rankings over the bank-merchant rollup.

Inputs are one year of a rollup (see rollups.scan_rollup_year). Ties are
broken on the remaining key columns, ascending, never by arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.columns import desc_amount_then, money_sum
from cardpulse.operators.ranking import top_k, top_k_per_group
from cardpulse.operators.rollups import ROLLUPS_WITH

# Equivalent SQL (DuckDB) for the rankings; {year}, {k}, {top_n}, {s} are parameters.
BANK_TOTALS_SQL = (
    ROLLUPS_WITH
    + """
SELECT bank, CAST(sum(amount) AS DECIMAL(28,2)) AS amount, CAST(sum(order_count) AS BIGINT) AS order_count
FROM bmm WHERE year = {year} GROUP BY bank"""
)
MERCHANT_TOTALS_SQL = (
    ROLLUPS_WITH
    + """
SELECT merchant_id, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
       CAST(sum(order_count) AS BIGINT) AS order_count
FROM bmm WHERE year = {year} GROUP BY merchant_id"""
)
TOP_BANKS_SQL = (
    ROLLUPS_WITH
    + """,
t AS (SELECT bank, sum(amount) AS amount FROM bmm WHERE year = {year} GROUP BY bank)
SELECT bank, CAST(amount AS DECIMAL(28,2)) AS amount,
       CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, bank) AS INTEGER) AS rank
FROM t QUALIFY rank <= {k}"""
)
TOP_MERCHANTS_SQL = (
    ROLLUPS_WITH
    + """,
t AS (SELECT merchant_id, sum(amount) AS amount FROM bmm WHERE year = {year} GROUP BY merchant_id)
SELECT merchant_id, CAST(amount AS DECIMAL(28,2)) AS amount,
       CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, merchant_id) AS INTEGER) AS rank
FROM t QUALIFY rank <= {k}"""
)
TOP_MERCHANTS_PER_BANK_SQL = (
    ROLLUPS_WITH
    + """,
t AS (SELECT bank, merchant_id, sum(amount) AS amount, sum(order_count) AS order_count
      FROM bmm WHERE year = {year} GROUP BY bank, merchant_id)
SELECT bank, merchant_id, CAST(amount AS DECIMAL(28,2)) AS amount, CAST(order_count AS BIGINT) AS order_count,
       CAST(row_number() OVER (PARTITION BY bank ORDER BY amount DESC NULLS LAST, merchant_id) AS INTEGER) AS rank
FROM t QUALIFY rank <= {top_n}"""
)
TOP_SEGMENTS_PER_MERCHANT_SQL = (
    ROLLUPS_WITH
    + """,
mt AS (SELECT merchant_id, sum(amount) AS amount FROM bmm WHERE year = {year} GROUP BY merchant_id),
top AS (SELECT merchant_id FROM mt QUALIFY row_number() OVER (ORDER BY amount DESC NULLS LAST, merchant_id) <= {k}),
t AS (SELECT merchant_id, segment, sum(amount) AS amount FROM bmm
      WHERE year = {year} AND merchant_id IN (SELECT merchant_id FROM top) GROUP BY merchant_id, segment)
SELECT merchant_id, segment, CAST(amount AS DECIMAL(28,2)) AS amount,
       CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY amount DESC NULLS LAST, segment NULLS FIRST)
            AS INTEGER) AS rank
FROM t QUALIFY rank <= {s}"""
)
ROLLUP_ROW_COUNTS_SQL = (
    ROLLUPS_WITH
    + """
SELECT 'bank_merchant_monthly' AS rollup_name, CAST(count(*) AS BIGINT) AS row_count FROM bmm WHERE year = {year}
UNION ALL
SELECT 'merchant_gender_monthly', CAST(count(*) AS BIGINT) FROM mgm WHERE year = {year}
UNION ALL
SELECT 'merchant_gender_segment_monthly', CAST(count(*) AS BIGINT) FROM mgsm WHERE year = {year}"""
)


def bank_totals(bmm_year: DataFrame) -> DataFrame:
    """Yearly value and order count per bank ('UNKNOWN' included)."""
    return bmm_year.groupBy("bank").agg(
        money_sum().alias("amount"), F.sum("order_count").cast("bigint").alias("order_count")
    )


def merchant_totals(bmm_year: DataFrame) -> DataFrame:
    """Yearly value and order count per merchant, over all banks and segments."""
    return bmm_year.groupBy("merchant_id").agg(
        money_sum().alias("amount"), F.sum("order_count").cast("bigint").alias("order_count")
    )


def top_banks(bmm_year: DataFrame, k: int = 5) -> DataFrame:
    """The k banks with the highest yearly value."""
    totals = bank_totals(bmm_year).select("bank", "amount")
    return top_k(totals, desc_amount_then("bank"), k)


def top_merchants(bmm_year: DataFrame, k: int = 5) -> DataFrame:
    """The k merchants with the highest yearly value; drives the top-merchant reports."""
    totals = merchant_totals(bmm_year).select("merchant_id", "amount")
    return top_k(totals, desc_amount_then("merchant_id"), k)


def bank_merchant_totals(bmm_year: DataFrame) -> DataFrame:
    """Yearly value and order count per (bank, merchant)."""
    return bmm_year.groupBy("bank", "merchant_id").agg(
        money_sum().alias("amount"), F.sum("order_count").cast("bigint").alias("order_count")
    )


def top_merchants_per_bank(bmm_year: DataFrame, top_n: int = 4) -> DataFrame:
    """Each bank's top_n merchants by yearly value, ranked from 1."""
    ranked = top_k_per_group(
        bank_merchant_totals(bmm_year), ["bank"], desc_amount_then("merchant_id"), top_n
    )
    return ranked.select("bank", "merchant_id", "amount", "order_count", "rank")


def keep_top_merchants(df: DataFrame, top: DataFrame) -> DataFrame:
    """Rows whose merchant is in a top-k list."""
    return df.join(top.select("merchant_id"), "merchant_id", "left_semi")


def top_segments_per_merchant(bmm_year: DataFrame, k: int = 5, s: int = 5) -> DataFrame:
    """For each of the top k merchants, its s highest segments by yearly value."""
    rows = keep_top_merchants(bmm_year, top_merchants(bmm_year, k))
    per_segment = rows.groupBy("merchant_id", "segment").agg(money_sum().alias("amount"))
    ranked = top_k_per_group(per_segment, ["merchant_id"], desc_amount_then("segment"), s)
    return ranked.select("merchant_id", "segment", "amount", "rank")


def rollup_row_counts(bmm_year: DataFrame, mgm_year: DataFrame, mgsm_year: DataFrame) -> DataFrame:
    """Rows each rollup holds for the year (0 when none)."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("rollup_name"), "row_count"
        )
        for name, df in (
            ("bank_merchant_monthly", bmm_year),
            ("merchant_gender_monthly", mgm_year),
            ("merchant_gender_segment_monthly", mgsm_year),
        )
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
