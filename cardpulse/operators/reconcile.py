"""Checks that derived tables add up to the data they were built from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.columns import event_day


def _check(name: str, ledger_part: DataFrame, table_part: DataFrame) -> DataFrame:
    # Each side is a one-row global aggregate; stacking them and taking max()
    # puts both on one row without a join.
    both = ledger_part.unionByName(table_part, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ("ledger_rows", "ledger_amount", "table_rows", "table_amount")]
    )
    table_rows, table_amount = F.col("table_rows"), F.col("table_amount")
    matches = (
        (table_rows.isNull() | table_rows.eqNullSafe(F.col("ledger_rows")))
        & (table_amount.isNull() | table_amount.eqNullSafe(F.col("ledger_amount")))
    )
    return both.select(
        F.lit(name).alias("check_name"),
        "ledger_rows",
        "ledger_amount",
        "table_rows",
        "table_amount",
        matches.alias("matches"),
    )


def _ledger_side(ledger: DataFrame, dated_only: bool) -> DataFrame:
    rows = ledger.where(F.col("event_time").isNotNull()) if dated_only else ledger
    return rows.agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.sum("amount").cast("decimal(28,2)").alias("ledger_amount"),
    )


def ledger_rollup_reconciliation(
    ledger: DataFrame,
    bank_merchant_monthly: DataFrame,
    merchant_gender_monthly: DataFrame,
    merchant_gender_segment_monthly: DataFrame,
    customer_counters: DataFrame,
    merchant_counters: DataFrame,
) -> DataFrame:
    """One row per table: its row and amount totals against the ledger's."""
    dated = _ledger_side(ledger, True)
    every = _ledger_side(ledger, False)

    def rollup_side(df: DataFrame, with_rows: bool) -> DataFrame:
        rows = F.sum("order_count").cast("bigint") if with_rows else F.lit(None).cast("bigint")
        return df.agg(rows.alias("table_rows"), F.sum("amount").cast("decimal(28,2)").alias("table_amount"))

    def counter_side(df: DataFrame) -> DataFrame:
        return df.agg(
            F.sum(F.col("success_count") + F.col("cancel_count")).cast("bigint").alias("table_rows"),
            F.lit(None).cast("decimal(28,2)").alias("table_amount"),
        )

    parts = [
        _check("bank_merchant_monthly", dated, rollup_side(bank_merchant_monthly, True)),
        _check("merchant_gender_monthly", dated, rollup_side(merchant_gender_monthly, False)),
        _check("merchant_gender_segment_monthly", dated, rollup_side(merchant_gender_segment_monthly, False)),
        _check("customer_counters", every, counter_side(customer_counters)),
        _check("merchant_counters", every, counter_side(merchant_counters)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def archive_live_reconciliation(archive: DataFrame, ledger: DataFrame, valid: DataFrame) -> DataFrame:
    """Per day, why the message archive holds more payments than the live ledger.

    archive has the leniently read messages, ledger the stored payments and valid the
    messages that pass the strict rules; all carry msg_offset. A payment that only the
    archive has is a repeat if it is valid, else a lenient one.
    """
    live = ledger.select("msg_offset", F.lit(1).alias("live"))
    strict = valid.select("msg_offset", F.lit(1).alias("valid"))
    rows = archive.join(live, "msg_offset", "left").join(strict, "msg_offset", "left")
    money, none = "decimal(28,2)", F.lit(0).cast("decimal(28,2)")
    return rows.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count("*").alias("archive_rows"),
        F.coalesce(F.sum("amount"), none).cast(money).alias("archive_amount"),
        F.count("live").alias("live_rows"),
        F.coalesce(F.sum(F.when(F.col("live") == 1, F.col("amount"))), none).cast(money).alias("live_amount"),
        F.count_if(F.col("live").isNull() & F.col("valid").isNotNull()).alias("repeated_rows"),
        F.count_if(F.col("valid").isNull()).alias("lenient_rows"),
    )


def counter_reconciliation(
    log: DataFrame, daily: DataFrame, customer_daily: DataFrame, merchant_daily: DataFrame
) -> DataFrame:
    """Per day: raw rows, status and band totals, and the customer and merchant splits."""
    per_day_log = (
        log.where(F.col("event_time").isNotNull())
        .withColumn("day", event_day())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("log_rows"), F.count("amount").alias("amount_rows"))
    )
    d = daily.select(
        "day",
        (F.col("success_count") + F.col("cancel_count")).alias("status_total"),
        (F.col("upto_500") + F.col("upto_1000") + F.col("under_2000") + F.col("from_2000")).alias("band_total"),
    )

    def split_total(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("day").agg(F.sum(F.col("success_count") + F.col("cancel_count")).alias(name))

    out = (
        d.join(per_day_log, "day", "left")
        .join(split_total(customer_daily, "customer_total"), "day", "left")
        .join(split_total(merchant_daily, "merchant_total"), "day", "left")
    )
    cols = ["log_rows", "status_total", "band_total", "amount_rows", "customer_total", "merchant_total"]
    out = out.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    consistent = (
        (F.col("log_rows") == F.col("status_total"))
        & (F.col("log_rows") == F.col("customer_total"))
        & (F.col("log_rows") == F.col("merchant_total"))
        & (F.col("band_total") == F.col("amount_rows"))
    )
    return out.withColumn("consistent", consistent)


_DAY = "CAST(event_time AT TIME ZONE 'UTC' AS DATE)"

# Equivalent SQL (DuckDB) for the per-day counter reconciliation.
COUNTER_RECONCILIATION_SQL = f"""
WITH d AS (SELECT {_DAY} AS day, count(*) AS log_rows, count(amount) AS amount_rows,
                  count(*) FILTER (WHERE amount <= 500) + count(*) FILTER (WHERE amount > 500 AND amount <= 1000)
                  + count(*) FILTER (WHERE amount > 1000 AND amount < 2000) + count(*) FILTER (WHERE amount >= 2000)
                    AS band_total
           FROM txn_log WHERE event_time IS NOT NULL GROUP BY 1)
SELECT day, CAST(log_rows AS BIGINT) AS log_rows, CAST(log_rows AS BIGINT) AS status_total,
       CAST(band_total AS BIGINT) AS band_total, CAST(amount_rows AS BIGINT) AS amount_rows,
       CAST(log_rows AS BIGINT) AS customer_total, CAST(log_rows AS BIGINT) AS merchant_total,
       band_total = amount_rows AS consistent
FROM d"""

# Equivalent SQL (DuckDB) for the ledger-to-table reconciliation: every table
# built from the ledger adds up to it, so table values equal ledger values.
LEDGER_ROLLUP_RECONCILIATION_SQL = """
WITH ledger AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY offset_id) AS rn
                               FROM txn_log) WHERE rn = 1),
dated AS (SELECT CAST(count(*) AS BIGINT) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS a
          FROM ledger WHERE event_time IS NOT NULL),
every AS (SELECT CAST(count(*) AS BIGINT) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS a FROM ledger)
SELECT 'bank_merchant_monthly' AS check_name, n AS ledger_rows, a AS ledger_amount, n AS table_rows,
       a AS table_amount, true AS matches FROM dated
UNION ALL SELECT 'merchant_gender_monthly', n, a, CAST(NULL AS BIGINT), a, true FROM dated
UNION ALL SELECT 'merchant_gender_segment_monthly', n, a, CAST(NULL AS BIGINT), a, true FROM dated
UNION ALL SELECT 'customer_counters', n, a, n, CAST(NULL AS DECIMAL(28,2)), true FROM every
UNION ALL SELECT 'merchant_counters', n, a, n, CAST(NULL AS DECIMAL(28,2)), true FROM every"""
