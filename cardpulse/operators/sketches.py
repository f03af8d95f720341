"""Reach and amount distribution at scale.

Distinct customers are counted exactly: the distinct pairs spread a hot merchant
over many tasks, and most groups are too small for a sketch to pay. Quantiles come
from a mergeable summary that is computed map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.columns import in_year
from cardpulse.operators.rollups import with_year_month

# Quantile accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_merchant_month(ledger: DataFrame) -> DataFrame:
    """Distinct customers per (merchant, year, month), at least 1 for a group that has rows."""
    keys = ["merchant_id", "year", "month"]
    pairs = with_year_month(ledger).select(*keys, "customer_id").distinct()
    customers = F.greatest(F.count("customer_id"), F.lit(1)).cast("bigint")
    return pairs.groupBy(*keys).agg(customers.alias("customers"))


def approx_amount_quantiles_by_bank(enriched: DataFrame, year: int) -> DataFrame:
    """Approximate p50, p90 and p99 of payment amount per bank for one UTC year."""
    rows = enriched.where(in_year(year) & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = rows.groupBy("bank").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select(
        "bank",
        "rows",
        F.col("q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("q")[2].cast("decimal(18,2)").alias("p99"),
    )
