"""Monthly rollups kept up to date with slices of the log, and the yearly reports restated from them.

The log is read once per slice. A slice adds its new payments to the stored ledger and
their sums to the stored rollups, late ones in their own event month, so reports never
go back to the log. Adding a slice again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.columns import money_sum
from cardpulse.operators import enrich, ledger, reports, rollups
from cardpulse.plans import yearly
from cardpulse.sources import keyed_table

BANKS = "bank_merchant_monthly"
FIGURES = ["amount", "order_count", "top_share_pct"]


def add_log_slice(
    spark: SparkSession, tables: yearly.RollupTables, log: DataFrame, card_feed: DataFrame, holder_feed: DataFrame, load_id: int
) -> None:
    """Add the payments that a slice of the log brings; slices are numbered in arrival order."""
    fresh = ledger.append_new_transactions(log, tables.path("ledger"), load_id)
    enriched = enrich.enrich_transactions(fresh, card_feed, holder_feed).persist()
    try:
        for name, build in yearly.ROLLUP_BUILDERS.items():
            values = [c for c in ("amount", "order_count") if c in rollups.ROLLUP_COLUMNS[name]]
            keys = [c for c in rollups.ROLLUP_COLUMNS[name] if c not in values]
            delta = build(enriched).withColumn("amount", F.col("amount").cast("decimal(28,2)"))
            keyed_table.merge_additive(spark, tables.path(name), delta, keys, values, load_id, folders=["year", "month"])
    finally:
        enriched.unpersist()


def bank_figures(bank_rollup: DataFrame, top_n: int = 4) -> DataFrame:
    """Yearly value, orders and share of the top merchants for every year and bank."""
    per_merchant = bank_rollup.groupBy("year", "bank", "merchant_id").agg(
        money_sum().alias("amount"), F.sum("order_count").cast("bigint").alias("order_count")
    )
    return reports.merchant_concentration(per_merchant, ["year", "bank"], top_n).select("year", "bank", *FIGURES)


def restate_yearly_reports(
    spark: SparkSession,
    tables: yearly.RollupTables,
    log: DataFrame,
    card_feed: DataFrame,
    holder_feed: DataFrame,
    load_id: int,
    out_dir: str,
    top_n: int = 4,
) -> DataFrame:
    """Add a slice, write the yearly reports of every year it changed, and set new bank figures beside the old.

    One row per year and bank. `restated` says whether a figure differs from the one
    before; a bank that had no payments in the year then has null old figures.
    """
    # Stored files never change, so the rollup can still be read as it was before.
    before = bank_figures(keyed_table.read_keyed(spark, tables.path(BANKS)), top_n)
    add_log_slice(spark, tables, log, card_feed, holder_feed, load_id)
    # The reports read each rollup many times, so its slices are added up once, before them.
    for name in yearly.ROLLUP_BUILDERS:
        keyed_table.compact(spark, tables.path(name))
    after = bank_figures(keyed_table.read_keyed(spark, tables.path(BANKS)), top_n)
    old = before.withColumnsRenamed({name: f"old_{name}" for name in FIGURES})
    same = F.lit(True)
    for name in FIGURES:
        same = same & F.col(name).eqNullSafe(F.col(f"old_{name}"))
    compared = after.join(old, ["year", "bank"], "left")
    compared = compared.select("year", "bank", *FIGURES, *[f"old_{name}" for name in FIGURES], (~same).alias("restated"))
    path = f"{out_dir}/bank_figures"
    compared.write.parquet(path)
    figures = spark.read.schema(compared.schema).parquet(path)
    for row in figures.where("restated").select("year").distinct().orderBy("year").collect():
        yearly.write_yearly_reports(spark, tables, row["year"], out_dir)
    return figures


# Equivalent SQL (DuckDB): the figures over the whole log and over the log before the cut.
_FIGURES = """SELECT year, bank, CAST(sum(amount) AS DECIMAL(28,2)) AS amount, CAST(sum(order_count) AS BIGINT) AS order_count,
       CAST(CASE WHEN sum(amount) <> 0 THEN round(100 * CAST(sum(amount) FILTER (WHERE r <= {top_n}) AS DECIMAL(38,10))
                                                  / sum(amount), 2) END AS DECIMAL(38,2)) AS top_share_pct
FROM (SELECT *, row_number() OVER (PARTITION BY year, bank ORDER BY amount DESC NULLS LAST, merchant_id) AS r
      FROM (SELECT year(event_time AT TIME ZONE 'UTC') AS year, bank, merchant_id, sum(amount) AS amount, count(*) AS order_count
            FROM ({payments}) WHERE event_time IS NOT NULL GROUP BY ALL))
GROUP BY ALL"""
_BEFORE = enrich.ENRICH_TRANSACTIONS_SQL.replace("FROM txn_log", "FROM (SELECT * FROM txn_log WHERE offset_id < {cut})")
RESTATE_YEARLY_REPORTS_SQL = f"""
WITH n AS ({_FIGURES.replace("{payments}", enrich.ENRICH_TRANSACTIONS_SQL)}),
o AS ({_FIGURES.replace("{payments}", _BEFORE)})
SELECT CAST(n.year AS INTEGER) AS year, n.bank, n.amount, n.order_count, n.top_share_pct, o.amount AS old_amount,
       o.order_count AS old_order_count, o.top_share_pct AS old_top_share_pct,
       n.amount IS DISTINCT FROM o.amount OR n.order_count IS DISTINCT FROM o.order_count
         OR n.top_share_pct IS DISTINCT FROM o.top_share_pct AS restated
FROM n LEFT JOIN o ON n.year = o.year AND n.bank = o.bank"""
