"""The five yearly reports over one year of the monthly rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.columns import desc_amount_then, money_sum
from cardpulse.operators.ranking import top_k_per_group

from cardpulse.operators.rankings import (
    bank_merchant_totals,
    keep_top_merchants,
    top_merchants,
    top_segments_per_merchant,
)
from cardpulse.operators.rollups import ROLLUPS_WITH

_TOP_MERCHANTS_CTE = """,
mt AS (SELECT merchant_id, sum(amount) AS amount FROM bmm WHERE year = {year} GROUP BY merchant_id),
top AS (SELECT merchant_id FROM mt QUALIFY row_number() OVER (ORDER BY amount DESC NULLS LAST, merchant_id) <= {k})"""

# Equivalent SQL (DuckDB) for the reports.
BANK_MERCHANT_CONCENTRATION_SQL = (
    ROLLUPS_WITH
    + """,
bm AS (SELECT bank, merchant_id, sum(amount) AS amount, sum(order_count) AS order_count
       FROM bmm WHERE year = {year} GROUP BY bank, merchant_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY bank ORDER BY amount DESC NULLS LAST, merchant_id) AS r FROM bm)
SELECT bank, CAST(sum(amount) AS DECIMAL(28,2)) AS amount, CAST(sum(order_count) AS BIGINT) AS order_count,
       CAST(CASE WHEN sum(amount) = 0 OR sum(amount) IS NULL THEN NULL
                 ELSE round(100 * CAST(sum(amount) FILTER (WHERE r <= {top_n}) AS DECIMAL(38,10))
                            / sum(amount), 2) END AS DECIMAL(38,2)) AS top_share_pct,
       CAST(sum(order_count) FILTER (WHERE r <= {top_n}) AS BIGINT) AS top_order_count
FROM ranked GROUP BY bank"""
)
TOP_MERCHANT_QUARTERLY_SQL = (
    ROLLUPS_WITH
    + _TOP_MERCHANTS_CTE
    + """
SELECT merchant_id, CAST((month + 2) // 3 AS INTEGER) AS period, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM bmm WHERE year = {year} AND merchant_id IN (SELECT merchant_id FROM top) GROUP BY ALL"""
)
TOP_MERCHANT_SEGMENT_MONTHLY_SQL = (
    ROLLUPS_WITH
    + _TOP_MERCHANTS_CTE
    + """,
seg AS (SELECT merchant_id, segment, sum(amount) AS amount FROM bmm
        WHERE year = {year} AND merchant_id IN (SELECT merchant_id FROM top) GROUP BY ALL),
topseg AS (SELECT merchant_id, segment FROM seg
           QUALIFY row_number() OVER (PARTITION BY merchant_id
                                      ORDER BY amount DESC NULLS LAST, segment NULLS FIRST) <= {s})
SELECT b.merchant_id, b.segment, b.month, CAST(sum(b.amount) AS DECIMAL(28,2)) AS amount
FROM bmm b JOIN topseg t ON b.merchant_id = t.merchant_id AND b.segment IS NOT DISTINCT FROM t.segment
WHERE b.year = {year} GROUP BY ALL"""
)
TOP_MERCHANT_GENDER_SQL = (
    ROLLUPS_WITH
    + _TOP_MERCHANTS_CTE
    + """
SELECT year, merchant_id, month, gender, CAST(amount AS DECIMAL(28,2)) AS amount
FROM mgm WHERE year = {year} AND merchant_id IN (SELECT merchant_id FROM top)"""
)
TOP_MERCHANT_GENDER_SEGMENT_SQL = (
    ROLLUPS_WITH
    + _TOP_MERCHANTS_CTE
    + """
SELECT year, merchant_id, month, gender, segment, CAST(amount AS DECIMAL(28,2)) AS amount
FROM mgsm WHERE year = {year} AND merchant_id IN (SELECT merchant_id FROM top)"""
)


def bank_merchant_concentration(bmm_year: DataFrame, top_n: int = 4) -> DataFrame:
    """Per bank: yearly totals and the share of value and orders from its own top merchants."""
    return merchant_concentration(bank_merchant_totals(bmm_year), ["bank"], top_n)


def merchant_concentration(per_merchant: DataFrame, group: list[str], top_n: int) -> DataFrame:
    """Per group of (group, merchant) totals: its totals, and the share of its own top merchants.

    The top_n side is trimmed per task before its shuffle, so no group's merchant list
    is ever gathered into one task.
    """
    totals = per_merchant.groupBy(*group).agg(
        money_sum().alias("amount"), F.sum("order_count").cast("bigint").alias("order_count")
    )
    top = (
        top_k_per_group(per_merchant, group, desc_amount_then("merchant_id"), top_n)
        .groupBy(*group)
        .agg(
            money_sum().alias("top_amount"),
            F.sum("order_count").cast("bigint").alias("top_order_count"),
        )
    )
    joined = totals.join(top, group, "left")
    # Hundredths of a percent by whole-number division, so the share is rounded once.
    hundredths = F.expr("(20000 * abs(top_amount) + abs(amount)) div nullif(2 * abs(amount), 0)") * F.signum(F.col("top_amount") * F.signum("amount"))
    share = (hundredths.cast("decimal(20,0)") / 100).cast("decimal(38,2)")
    pct = F.when(F.col("amount").isNull() | (F.col("amount") == 0), F.lit(None)).otherwise(share)
    return joined.select(
        *group,
        "amount",
        "order_count",
        pct.cast("decimal(38,2)").alias("top_share_pct"),
        "top_order_count",
    )


def nest_by_merchant(report: DataFrame, inner: list[str]) -> DataFrame:
    """One row per merchant with its report rows as a sorted array of structs.

    A merchant's list is bounded (at most 12 months per segment), so
    collecting it per group is safe.
    """
    return report.groupBy("merchant_id").agg(
        F.sort_array(F.collect_list(F.struct(*inner))).alias("rows")
    )


def top_merchant_quarterly(bmm_year: DataFrame, k: int = 5, grain: str = "quarter") -> DataFrame:
    """Value per quarter (or month) of the year's top k merchants."""
    if grain not in ("quarter", "month"):
        raise ValueError("grain must be 'quarter' or 'month'")
    rows = keep_top_merchants(bmm_year, top_merchants(bmm_year, k))
    period = ((F.col("month") + 2) / 3).cast("int") if grain == "quarter" else F.col("month")
    return (
        rows.withColumn("period", period.cast("int"))
        .groupBy("merchant_id", "period")
        .agg(money_sum().alias("amount"))
    )


def top_merchant_segment_monthly(bmm_year: DataFrame, k: int = 5, s: int = 5) -> DataFrame:
    """Monthly value of each top merchant's top segments (NULL segment matches NULL)."""
    pairs = top_segments_per_merchant(bmm_year, k, s).select(
        F.col("merchant_id").alias("t_merchant"), F.col("segment").alias("t_segment")
    )
    cond = (F.col("merchant_id") == F.col("t_merchant")) & F.col("segment").eqNullSafe(F.col("t_segment"))
    rows = bmm_year.join(pairs, cond, "left_semi")
    return rows.groupBy("merchant_id", "segment", "month").agg(money_sum().alias("amount"))


def top_merchant_gender(mgm_year: DataFrame, bmm_year: DataFrame, k: int = 5) -> DataFrame:
    """The year's gender rollup rows of the top k merchants, not aggregated further."""
    rows = keep_top_merchants(mgm_year, top_merchants(bmm_year, k))
    return rows.select("year", "merchant_id", "month", "gender", "amount")


def top_merchant_gender_segment(mgsm_year: DataFrame, bmm_year: DataFrame, k: int = 5) -> DataFrame:
    """The year's gender-segment rollup rows of the top k merchants."""
    rows = keep_top_merchants(mgsm_year, top_merchants(bmm_year, k))
    return rows.select("year", "merchant_id", "month", "gender", "segment", "amount")


# Equivalent SQL (DuckDB) for the monthly bank trend and the top-merchant profile.
BANK_MONTHLY_TREND_SQL = (
    ROLLUPS_WITH
    + """
SELECT bank, year, month, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
       CAST(sum(order_count) AS BIGINT) AS order_count
FROM bmm GROUP BY bank, year, month"""
)
MERCHANT_PROFILE_REPORT_SQL = (
    ROLLUPS_WITH
    + """,
mt AS (SELECT merchant_id, sum(amount) AS amount FROM bmm WHERE year = {year} GROUP BY merchant_id),
top AS (SELECT merchant_id, amount,
               row_number() OVER (ORDER BY amount DESC NULLS LAST, merchant_id) AS rank
        FROM mt QUALIFY rank <= {k}),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY feed_seq DESC) AS rn
                       FROM merchant_feed) WHERE rn = 1)
SELECT t.merchant_id, CAST(t.amount AS DECIMAL(28,2)) AS amount, CAST(t.rank AS INTEGER) AS rank,
       c.name, c.state, c.country
FROM top t LEFT JOIN cur c ON t.merchant_id = c.merchant_id"""
)


def bank_monthly_trend(bmm: DataFrame) -> DataFrame:
    """Value and order count per bank and calendar month, over every year of the rollup."""
    return bmm.groupBy("bank", "year", "month").agg(
        money_sum().alias("amount"), F.sum("order_count").cast("bigint").alias("order_count")
    )


def merchant_profile_report(bmm_year: DataFrame, merchants: DataFrame, k: int = 5) -> DataFrame:
    """The year's top k merchants with their current name, state and country.

    merchants is the current merchant table (one row per merchant_id); the k
    ranked rows are the small side of the join. Merchants without a record
    keep NULL details.
    """
    top = top_merchants(bmm_year, k)
    details = merchants.select("merchant_id", "name", "state", "country")
    return top.join(details, "merchant_id", "left").select(
        "merchant_id", "amount", "rank", "name", "state", "country"
    )
