"""The streaming transaction ledger and the live counter and rollup tables.

One stream carries all four topics in arrival order. `msg_offset` is a message's place
in that order: any sortable value, such as one number over all topics, or a struct of
arrival time, topic and the topic's own number. Each micro-batch N:

1. decodes its messages and writes their rejects;
2. keeps, per tx_id, the first valid transaction message and drops ids the
   ledger already holds (an anti join on ids);
3. looks up bank and gender as of each transaction's arrival: a card message
   is in force for its (card_id, bank) from its offset until the next message
   for the same pair. Of earlier batches only the current cards and customers
   matter, which are tables of their own, so no batch reads their history;
4. appends the new ledger rows as batch N;
5. derives counter and rollup deltas from exactly those rows and adds them to
   the live tables;
6. brings the card and customer tables up to date, last, so that a replay of the
   batch finds them as they were.

Every table applies a batch once, so any micro-batch split along the arrival order,
replay or restart gives the same tables. Card and customer messages never restate
stored ledger rows.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.functions.columns import COUNTER_COLUMNS, UNKNOWN
from cardpulse.operators import counters, rollups
from cardpulse.operators.ranking import earliest_per_key
from cardpulse.sources import keyed_table, wire
from cardpulse.streaming.sources import in_arrival_order, run_continuously, run_until_caught_up
from cardpulse.streaming.upserts import write_batch_rejects

LEDGER_COLUMNS = wire.decoded_columns("transaction") + ["bank", "gender"]

# Tables of the current cards and customers: name -> key.
STATE_TABLES = {"card": ("cards", ["card_id", "bank"]), "customer": ("customers", ["customer_id"])}

# Live tables: name -> (keys, value columns). The monthly ones all count their orders, as a
# correction can leave a group without any.
MONTHLY_TABLES = {
    "bank_merchant_monthly": ["bank", "merchant_id", "segment"],
    "merchant_gender_monthly": ["merchant_id", "gender"],
    "merchant_gender_segment_monthly": ["merchant_id", "gender", "segment"],
}
LIVE_TABLES = {
    "customer_counters": (["customer_id"], COUNTER_COLUMNS),
    "merchant_counters": (["merchant_id"], COUNTER_COLUMNS),
    "daily_counters": (["day"], COUNTER_COLUMNS),
} | {name: (["year", "month", *keys], ["amount", "order_count"]) for name, keys in MONTHLY_TABLES.items()}
# Banks and genders of stored payments that became known later.
CORRECTIONS = "corrections"


@dataclass(frozen=True)
class LedgerTables:
    """Folder layout of one ledger job's outputs, and the running query when the
    job was started with an interval (stop it with query.stop())."""

    root: str
    query: object = field(default=None, compare=False)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def _in_force(events: DataFrame, pair: list[str]) -> DataFrame:
    """Each message with the offset of the next message for the same key."""
    w = Window.partitionBy(*pair).orderBy("msg_offset")
    return events.withColumn("until_offset", F.lead("msg_offset").over(w))


def _as_of(tx: DataFrame, events: DataFrame, value: str, how) -> DataFrame:
    """Per transaction, an aggregate of the values in force at its arrival."""
    ev = events.select(
        F.col("customer_id").alias("ev_customer"),
        F.col("msg_offset").alias("from_offset"),
        "until_offset",
        F.col(value).alias("ev_value"),
    )
    cond = (
        (F.col("customer_id") == F.col("ev_customer"))
        & (F.col("from_offset") < F.col("msg_offset"))
        & (F.col("until_offset").isNull() | (F.col("until_offset") > F.col("msg_offset")))
    )
    return tx.select("msg_offset", "customer_id").join(ev, cond).groupBy("msg_offset").agg(
        how("ev_value").alias(value)
    )


def enrich_as_of_arrival(tx: DataFrame, cards: DataFrame, customers: DataFrame) -> DataFrame:
    """bank: smallest bank among the customer's cards in force; gender: of the
    customer record in force; 'UNKNOWN' when there is none."""
    banks = _as_of(tx, _in_force(cards, ["card_id", "bank"]), "bank", F.min)
    genders = _as_of(tx, _in_force(customers, ["customer_id"]), "gender", F.max)
    out = tx.join(banks, "msg_offset", "left").join(genders, "msg_offset", "left")
    return out.select(
        *wire.decoded_columns("transaction"),
        F.coalesce("bank", F.lit(UNKNOWN)).alias("bank"),
        F.coalesce("gender", F.lit(UNKNOWN)).alias("gender"),
    )


def _events(spark: SparkSession, tables: LedgerTables, entity: str, new: DataFrame, customers: DataFrame) -> DataFrame:
    """This batch's messages of a state table, and the table's rows of the batch's paying customers."""
    path = tables.path(STATE_TABLES[entity][0])
    if keyed_table.current_state(spark, path) is None:
        return new
    return keyed_table.read_keyed(spark, path, new.columns).join(customers, "customer_id", "left_semi").unionByName(new)


def live_deltas(new_rows: DataFrame) -> dict[str, DataFrame]:
    """Per live table, the additive change one batch of new ledger rows makes."""
    rows = new_rows.select(
        "customer_id", "merchant_id", "status", "event_time", "amount", "segment", "bank", "gender"
    )
    return {
        "customer_counters": counters.customer_counters(rows),
        "merchant_counters": counters.merchant_counters(rows),
        "daily_counters": counters.daily_counters(rows),
    } | {name: rollups.monthly_totals(rows, keys) for name, keys in MONTHLY_TABLES.items()}


def _new_rows(spark: SparkSession, checked: DataFrame, tables: LedgerTables) -> DataFrame:
    """The batch's payments that the ledger does not hold yet, with bank and gender."""
    tx = earliest_per_key(wire.valid_rows(checked, "transaction"), ["tx_id"], "msg_offset")
    if keyed_table.current_state(spark, tables.path("ledger")):
        stored = keyed_table.read_keyed(spark, tables.path("ledger"), ["tx_id"])
        # The small batch is the right side of the first join, so the stored ids stay
        # where they are; only those that come again go on.
        tx = tx.join(stored.join(tx.select("tx_id"), "tx_id", "left_semi"), "tx_id", "left_anti")
    paying = tx.select("customer_id").distinct()
    cards, customers = (_events(spark, tables, entity, wire.valid_rows(checked, entity), paying) for entity in STATE_TABLES)
    return enrich_as_of_arrival(tx, cards, customers)


def _side_by_side(spark: SparkSession, updates: list[tuple[Callable, tuple]]) -> None:
    """Run updates of different tables at once, as each alone is too small to fill a cluster."""
    with ThreadPoolExecutor(len(updates)) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(update), *arguments) for update, arguments in updates]:
            done.result()


def ledger_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables: LedgerTables) -> None:
    """Apply one micro-batch of messages (all topics) to the ledger and live tables."""
    checked = wire.check_messages(batch).persist()
    try:
        write_batch_rejects(wire.rejected(checked), tables.path("rejects"), batch_id)
        if keyed_table.read_batch(spark, tables.path("ledger"), batch_id) is None:
            keyed_table.append(spark, tables.path("ledger"), _new_rows(spark, checked, tables), batch_id)
        new_rows = keyed_table.read_batch(spark, tables.path("ledger"), batch_id)

        def add(name: str, delta: DataFrame) -> None:
            keyed_table.merge_additive(spark, tables.path(name), delta, *LIVE_TABLES[name], batch_id)

        def replace(entity: str, name: str, keys: list[str]) -> None:
            keyed_table.merge_latest(spark, tables.path(name), wire.valid_rows(checked, entity), keys, "msg_offset", batch_id)

        _side_by_side(spark, [(add, item) for item in live_deltas(new_rows).items()])
        _side_by_side(spark, [(replace, (entity, *table)) for entity, table in STATE_TABLES.items()])
    finally:
        checked.unpersist()


def stream_transaction_ledger(
    messages: DataFrame, out_root: str, checkpoint: str, interval: str | None = None
) -> LedgerTables:
    """Run the ledger job over a message stream: until caught up, or every
    interval (e.g. "1 second") in the background when one is given."""
    spark = messages.sparkSession
    tables = LedgerTables(out_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        ledger_batch(spark, batch, batch_id, tables)

    writer = messages.writeStream.foreachBatch(apply)
    if interval:
        return LedgerTables(out_root, run_continuously(writer, checkpoint, interval))
    run_until_caught_up(writer, checkpoint)
    return tables


def stream_ledger_from_topics(messages: DataFrame, out_root: str, checkpoint: str, interval: str | None = None) -> LedgerTables:
    """The ledger job over topics that each count their own offsets, as a broker's do.

    Micro-batches have to follow the arrival order. Numbering a topic from another start
    changes nothing but the stored numbers.
    """
    return stream_transaction_ledger(in_arrival_order(messages), out_root, checkpoint, interval)


def read_topic_ledger(spark: SparkSession, tables: LedgerTables) -> DataFrame:
    """The ledger of `stream_ledger_from_topics`, with each payment's offset in its own topic."""
    return read_ledger(spark, tables).select(F.col("msg_offset.number").alias("topic_offset"), *LEDGER_COLUMNS[1:])


def read_ledger(spark: SparkSession, tables: LedgerTables) -> DataFrame:
    """The ledger, with banks and genders corrected where a repair found them."""
    ledger = keyed_table.read_keyed(spark, tables.path("ledger"), LEDGER_COLUMNS)
    if keyed_table.current_state(spark, tables.path(CORRECTIONS)) is None:
        return ledger
    known = keyed_table.read_keyed(spark, tables.path(CORRECTIONS), ["tx_id", "bank", "gender"])
    found = known.select("tx_id", F.col("bank").alias("new_bank"), F.col("gender").alias("new_gender"))
    corrected = {name: F.coalesce(f"new_{name}", name) for name in ("bank", "gender")}
    return ledger.join(found, "tx_id", "left").withColumns(corrected).select(*LEDGER_COLUMNS)


def compact_tables(spark: SparkSession, tables: LedgerTables) -> None:
    """Fold the changes of all tables into snapshots, so that later batches read less history."""
    for name in ("ledger", *(name for name, _ in STATE_TABLES.values()), *LIVE_TABLES):
        keyed_table.compact(spark, tables.path(name))


def read_live_table(spark: SparkSession, tables: LedgerTables, name: str) -> DataFrame:
    keys, values = LIVE_TABLES[name]
    rows = keyed_table.read_keyed(spark, tables.path(name), [*keys, *values])
    return rows.where("order_count != 0").select(*rollups.ROLLUP_COLUMNS[name]) if name in MONTHLY_TABLES else rows


_TX_COLS = ", ".join(f"f.{c}" for c in wire.decoded_columns("transaction"))

# Equivalent SQL (DuckDB) for the final ledger: first valid message per id,
# with the bank and gender in force at its arrival.
STREAM_TRANSACTION_LEDGER_SQL = f"""
WITH tx AS ({wire.decode_sql("transaction")}),
cards AS ({wire.decode_sql("card")}),
custs AS ({wire.decode_sql("customer")}),
f AS (SELECT * FROM tx QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY msg_offset) = 1),
civ AS (SELECT customer_id, bank, msg_offset AS from_o,
               lead(msg_offset) OVER (PARTITION BY card_id, bank ORDER BY msg_offset) AS until_o FROM cards),
giv AS (SELECT customer_id, gender, msg_offset AS from_o,
               lead(msg_offset) OVER (PARTITION BY customer_id ORDER BY msg_offset) AS until_o FROM custs),
b AS (SELECT f.msg_offset, min(c.bank) AS bank FROM f JOIN civ c
        ON c.customer_id = f.customer_id AND c.from_o < f.msg_offset AND (c.until_o IS NULL OR c.until_o > f.msg_offset)
      GROUP BY f.msg_offset),
g AS (SELECT f.msg_offset, max(c.gender) AS gender FROM f JOIN giv c
        ON c.customer_id = f.customer_id AND c.from_o < f.msg_offset AND (c.until_o IS NULL OR c.until_o > f.msg_offset)
      GROUP BY f.msg_offset)
SELECT {_TX_COLS}, coalesce(b.bank, 'UNKNOWN') AS bank, coalesce(g.gender, 'UNKNOWN') AS gender
FROM f LEFT JOIN b ON f.msg_offset = b.msg_offset LEFT JOIN g ON f.msg_offset = g.msg_offset"""

_COUNTS = """CAST(count(*) FILTER (WHERE upper(status) = 'SUCCESS') AS BIGINT) AS success_count,
CAST(count(*) FILTER (WHERE upper(status) IS DISTINCT FROM 'SUCCESS') AS BIGINT) AS cancel_count,
CAST(count(*) FILTER (WHERE amount <= 500) AS BIGINT) AS upto_500,
CAST(count(*) FILTER (WHERE amount > 500 AND amount <= 1000) AS BIGINT) AS upto_1000,
CAST(count(*) FILTER (WHERE amount > 1000 AND amount < 2000) AS BIGINT) AS under_2000,
CAST(count(*) FILTER (WHERE amount >= 2000) AS BIGINT) AS from_2000"""
_YM = """CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month"""
_L = f"WITH l AS ({STREAM_TRANSACTION_LEDGER_SQL})\n"

# Equivalent SQL (DuckDB) for the live tables: the batch answer over the final ledger.
STREAM_CUSTOMER_COUNTERS_SQL = _L + f"SELECT customer_id, {_COUNTS} FROM l GROUP BY customer_id"
STREAM_MERCHANT_COUNTERS_SQL = _L + f"SELECT merchant_id, {_COUNTS} FROM l GROUP BY merchant_id"
STREAM_DAILY_COUNTERS_SQL = _L + f"SELECT CAST(event_time AS DATE) AS day, {_COUNTS} FROM l GROUP BY 1"
STREAM_BANK_MERCHANT_ROLLUP_SQL = _L + f"""SELECT {_YM}, bank, merchant_id, segment,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount, CAST(count(*) AS BIGINT) AS order_count
FROM l GROUP BY ALL"""
STREAM_MERCHANT_GENDER_ROLLUP_SQL = _L + f"""SELECT {_YM}, merchant_id, gender,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount FROM l GROUP BY ALL"""
STREAM_MERCHANT_GENDER_SEGMENT_ROLLUP_SQL = _L + f"""SELECT {_YM}, merchant_id, gender, segment,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount FROM l GROUP BY ALL"""
