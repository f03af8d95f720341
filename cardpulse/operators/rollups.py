"""Monthly rollups of the enriched ledger and their year-pruned scans.

Rollups are written partitioned by (year, month); a yearly report reads one
year's folders only (partition pruning), never the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.operators.enrich import ENRICHED_WITH

BANK_MERCHANT_COLUMNS = ["year", "month", "bank", "merchant_id", "segment", "amount", "order_count"]
GENDER_COLUMNS = ["year", "month", "merchant_id", "gender", "amount"]
GENDER_SEGMENT_COLUMNS = ["year", "month", "merchant_id", "gender", "segment", "amount"]

ROLLUP_COLUMNS = {
    "bank_merchant_monthly": BANK_MERCHANT_COLUMNS,
    "merchant_gender_monthly": GENDER_COLUMNS,
    "merchant_gender_segment_monthly": GENDER_SEGMENT_COLUMNS,
}

ROLLUP_TYPES = {
    "year": "int",
    "month": "int",
    "bank": "string",
    "merchant_id": "bigint",
    "gender": "string",
    "segment": "string",
    "amount": "decimal(28,2)",
    "order_count": "bigint",
}

_YM = """CAST(year(event_time AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(event_time AT TIME ZONE 'UTC') AS INTEGER) AS month"""

# Equivalent SQL for the three rollups (DuckDB).
BANK_MERCHANT_MONTHLY_SQL = (
    ENRICHED_WITH
    + f"""
SELECT {_YM}, bank, merchant_id, segment,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount, CAST(count(*) AS BIGINT) AS order_count
FROM enriched WHERE event_time IS NOT NULL GROUP BY ALL"""
)
MERCHANT_GENDER_MONTHLY_SQL = (
    ENRICHED_WITH
    + f"""
SELECT {_YM}, merchant_id, gender, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM enriched WHERE event_time IS NOT NULL GROUP BY ALL"""
)
MERCHANT_GENDER_SEGMENT_MONTHLY_SQL = (
    ENRICHED_WITH
    + f"""
SELECT {_YM}, merchant_id, gender, segment, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM enriched WHERE event_time IS NOT NULL GROUP BY ALL"""
)


def with_year_month(df: DataFrame) -> DataFrame:
    """Rows with an event time, plus its UTC year and month (1 to 12)."""
    return (
        df.where(F.col("event_time").isNotNull())
        .withColumn("year", F.year("event_time"))
        .withColumn("month", F.month("event_time"))
    )


def monthly_totals(enriched: DataFrame, keys: list[str]) -> DataFrame:
    """Value and order count per year, month and other keys, all statuses."""
    totals = [F.sum("amount").cast("decimal(28,2)").alias("amount"), F.count(F.lit(1)).alias("order_count")]
    return with_year_month(enriched).groupBy("year", "month", *keys).agg(*totals)


def bank_merchant_monthly(enriched: DataFrame) -> DataFrame:
    """Value and order count per (year, month, bank, merchant, segment), all statuses."""
    return (
        with_year_month(enriched)
        .groupBy("year", "month", "bank", "merchant_id", "segment")
        .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("order_count"))
        .select(*BANK_MERCHANT_COLUMNS)
    )


def merchant_gender_monthly(enriched: DataFrame) -> DataFrame:
    """Value per (year, month, merchant, gender)."""
    return (
        with_year_month(enriched)
        .groupBy("year", "month", "merchant_id", "gender")
        .agg(F.sum("amount").alias("amount"))
        .select(*GENDER_COLUMNS)
    )


def merchant_gender_segment_monthly(enriched: DataFrame) -> DataFrame:
    """Value per (year, month, merchant, gender, segment); segment is part of the key."""
    return (
        with_year_month(enriched)
        .groupBy("year", "month", "merchant_id", "gender", "segment")
        .agg(F.sum("amount").alias("amount"))
        .select(*GENDER_SEGMENT_COLUMNS)
    )


def write_rollup(rollup: DataFrame, path: str) -> None:
    """Write a rollup as Parquet folders year=/month=, replacing the months it holds.

    Rows are brought together by month first, which avoids a small file per task;
    a month that is large for one task is split.
    """
    (
        rollup.hint("rebalance", F.col("year"), F.col("month"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(path)
    )


def _read_rollup(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A written rollup, which may have no rows, with its columns in table order."""
    schema = ", ".join(f"{c} {ROLLUP_TYPES[c]}" for c in ROLLUP_COLUMNS[name])
    return spark.read.schema(schema).parquet(path).select(*ROLLUP_COLUMNS[name])


def scan_rollup_year(spark: SparkSession, path: str, name: str, year: int) -> DataFrame:
    """One year of a written rollup; only that year's folders are listed and read."""
    return _read_rollup(spark, path, name).where(F.col("year") == F.lit(year))


def scan_rollup(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A whole written rollup, columns in table order."""
    return _read_rollup(spark, path, name)


# CTE forms of the rollups, for equivalent SQL built on top of them.
ROLLUPS_WITH = (
    ENRICHED_WITH
    + f""",
bmm AS (SELECT {_YM}, bank, merchant_id, segment, sum(amount) AS amount, count(*) AS order_count
        FROM enriched WHERE event_time IS NOT NULL GROUP BY ALL),
mgm AS (SELECT {_YM}, merchant_id, gender, sum(amount) AS amount
        FROM enriched WHERE event_time IS NOT NULL GROUP BY ALL),
mgsm AS (SELECT {_YM}, merchant_id, gender, segment, sum(amount) AS amount
         FROM enriched WHERE event_time IS NOT NULL GROUP BY ALL)"""
)
