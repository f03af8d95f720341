"""Upkeep of the live tables: snapshots, and payments whose bank or gender became known late."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.columns import UNKNOWN
from cardpulse.operators.rollups import with_year_month
from cardpulse.sources import keyed_table
from cardpulse.streaming import ledger, upserts

# Snapshots by name, with the column that names a row.
SNAPSHOT_IDS = {"ledger": "tx_id", "cards": "card_id", "customers": "customer_id", "merchants": "merchant_id"}
SHOWN = {"msg_offset": "bigint", "id": "bigint", "customer_id": "bigint", "bank": "string", "gender": "string"}


def compact_live_tables(spark: SparkSession, tables: ledger.LedgerTables, merchants: str) -> DataFrame:
    """Fold the stored batches of the ledger job's tables and of the merchant table into snapshots.

    Micro-batches after this read the snapshots and newer batches only. The result lists
    the rows of the ledger, card, customer and merchant snapshots.
    """
    ledger.compact_tables(spark, tables)
    keyed_table.compact(spark, merchants)
    listed = []
    for name, key in SNAPSHOT_IDS.items():
        rows = keyed_table.read_snapshot(spark, merchants if name == "merchants" else tables.path(name))
        rows = rows.withColumn("id", F.col(key))
        columns = [F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in SHOWN.items()]
        listed.append(rows.select(F.lit(name).alias("table_name"), *columns))
    return reduce(DataFrame.unionByName, listed)


def find_repairs(payments: DataFrame, cards: DataFrame, customers: DataFrame) -> DataFrame:
    """Payments stored under an unknown bank or gender that the current cards and customers can name."""
    unknown = payments.where((F.col("bank") == UNKNOWN) | (F.col("gender") == UNKNOWN))
    stored = unknown.withColumnsRenamed({"bank": "stored_bank", "gender": "stored_gender"})
    banks = cards.groupBy("customer_id").agg(F.min("bank").alias("bank"))
    people = banks.join(customers.select("customer_id", "gender"), "customer_id", "full_outer")
    named = stored.join(people, "customer_id").withColumns(
        {name: F.when(F.col(f"stored_{name}") == UNKNOWN, F.coalesce(name, F.lit(UNKNOWN))).otherwise(F.col(f"stored_{name}")) for name in ("bank", "gender")}
    )
    changed = (F.col("bank") != F.col("stored_bank")) | (F.col("gender") != F.col("stored_gender"))
    shown = ["tx_id", "customer_id", "merchant_id", "event_time", "amount", "segment", "stored_bank", "bank", "stored_gender", "gender"]
    return named.where(changed).select(*shown)


def _moved(repairs: DataFrame, keys: list[str]) -> DataFrame:
    """What the repairs take from some groups of a monthly table and add to others."""
    sides = [
        F.struct(F.lit(sign).alias("sign"), F.col(bank).alias("bank"), F.col(gender).alias("gender"))
        for sign, bank, gender in ((-1, "stored_bank", "stored_gender"), (1, "bank", "gender"))
    ]
    rows = repairs.select("merchant_id", "event_time", "amount", "segment", F.explode(F.array(*sides)).alias("side"))
    rows = with_year_month(rows.select("merchant_id", "event_time", "amount", "segment", "side.*"))
    totals = rows.groupBy("year", "month", *keys).agg(
        F.sum(F.col("amount") * F.col("sign")).cast("decimal(28,2)").alias("amount"), F.sum("sign").cast("bigint").alias("order_count")
    )
    return totals.where("amount != 0 or order_count != 0")


def repair_unknown_attribution(spark: SparkSession, tables: ledger.LedgerTables) -> DataFrame:
    """Give payments stored under an unknown bank or gender the value that arrived since.

    Known values never change. The repairs are written down first, then the monthly
    tables move their amounts, and last the ledger shows them. Each step counts once, so
    a run that was interrupted is finished by the next one with the same repairs.
    """
    planned, applied = tables.path("planned_corrections"), tables.path(ledger.CORRECTIONS)
    state = keyed_table.current_state(spark, applied)
    number = state.last_batch + 1 if state else 0
    if keyed_table.read_batch(spark, planned, number) is None:
        cards, customers = (keyed_table.read_keyed(spark, tables.path(name)) for name, _ in ledger.STATE_TABLES.values())
        keyed_table.append(spark, planned, find_repairs(ledger.read_ledger(spark, tables), cards, customers), number)
    repairs = keyed_table.read_batch(spark, planned, number)
    for name, keys in ledger.MONTHLY_TABLES.items():
        keyed_table.correct(spark, tables.path(name), _moved(repairs, keys), f"repair {number}")
    found = repairs.select("tx_id", "bank", "gender", F.lit(number).alias("repair"))
    keyed_table.merge_latest(spark, applied, found, ["tx_id"], "repair", number)
    return repairs


_LEDGER = f"SELECT * FROM ({ledger.STREAM_TRANSACTION_LEDGER_SQL})"
_CARDS = f"SELECT * FROM ({upserts.STREAM_CARD_UPSERTS_SQL})"
_CUSTOMERS = f"SELECT * FROM ({upserts.STREAM_CUSTOMER_UPSERTS_SQL})"

# Equivalent SQL (DuckDB): the final rows of the four tables.
COMPACT_LIVE_TABLES_SQL = f"""
SELECT 'ledger' AS table_name, msg_offset, tx_id AS id, customer_id, bank, gender FROM ({_LEDGER})
UNION ALL SELECT 'cards', msg_offset, card_id, customer_id, bank, NULL FROM ({_CARDS})
UNION ALL SELECT 'customers', msg_offset, customer_id, customer_id, NULL, gender FROM ({_CUSTOMERS})
UNION ALL SELECT 'merchants', msg_offset, merchant_id, NULL, NULL, NULL FROM ({upserts.STREAM_MERCHANT_UPSERTS_SQL})"""

# Equivalent SQL (DuckDB): payments under an unknown value that the final tables can name.
REPAIR_UNKNOWN_ATTRIBUTION_SQL = f"""
WITH l AS ({_LEDGER}), b AS (SELECT customer_id, min(bank) AS bank FROM ({_CARDS}) GROUP BY 1), c AS ({_CUSTOMERS}),
r AS (SELECT l.tx_id, l.customer_id, l.merchant_id, l.event_time, l.amount, l.segment, l.bank AS stored_bank,
             CASE WHEN l.bank = 'UNKNOWN' THEN coalesce(b.bank, 'UNKNOWN') ELSE l.bank END AS bank, l.gender AS stored_gender,
             CASE WHEN l.gender = 'UNKNOWN' THEN coalesce(c.gender, 'UNKNOWN') ELSE l.gender END AS gender
      FROM l LEFT JOIN b USING (customer_id) LEFT JOIN c USING (customer_id))
SELECT * FROM r WHERE bank <> stored_bank OR gender <> stored_gender"""
