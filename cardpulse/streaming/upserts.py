"""Streaming upserts of cards, customers and merchants from their topics.

Each micro-batch decodes its topic's messages, writes the rejects of that
batch (replacing the batch's own folder, so a replay rewrites the same
rows), and upserts the valid rows into the keyed table: the message with the
largest msg_offset per key wins, which makes replays harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.sources import keyed_table, wire
from cardpulse.streaming.sources import run_continuously, run_until_caught_up

# Keys of the dimension tables: a card is keyed by card and bank as sent.
KEYS = {"customer": ["customer_id"], "card": ["card_id", "bank"], "merchant": ["merchant_id"]}


def table_columns(entity: str) -> list[str]:
    cols = wire.decoded_columns(entity)
    if entity == "card":  # key columns first
        cols = ["msg_offset", "card_id", "bank"] + [c for c in cols if c not in ("msg_offset", "card_id", "bank")]
    return cols


def write_batch_rejects(rejects: DataFrame, path: str, batch_id: int) -> None:
    (
        rejects.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def upsert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, entity: str, out_root: str) -> None:
    """Apply one micro-batch of messages to the entity's keyed table."""
    checked = wire.check_messages(batch, [entity]).persist()
    try:
        write_batch_rejects(wire.rejected(checked), f"{out_root}/rejects", batch_id)
        keyed_table.merge_latest(spark, f"{out_root}/table", wire.valid_rows(checked, entity), KEYS[entity], "msg_offset", batch_id)
    finally:
        checked.unpersist()


def stream_upserts(
    messages: DataFrame, entity: str, out_root: str, checkpoint: str, interval: str | None = None
):
    """Keep the entity's keyed table current from a message stream.

    Without an interval the query runs until it has caught up and stops; with
    one (the topics' cadence is "1 second", customers "2 seconds") it keeps
    running and the query handle is returned.
    """
    spark = messages.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, batch, batch_id, entity, out_root)

    writer = messages.writeStream.foreachBatch(apply)
    if interval:
        return run_continuously(writer, checkpoint, interval)
    run_until_caught_up(writer, checkpoint)
    return None


REJECTS_SCHEMA = "msg_offset bigint, topic string, payload string, reason string, batch_id bigint"


def stream_message_rejects(messages: DataFrame, path: str, checkpoint: str, interval: str | None = None):
    """Keep the invalid messages of all topics, with a reason, as they arrive.

    A micro-batch replaces its own rows when it is replayed. Without an interval the
    query runs until it has caught up; with one it keeps running and is returned.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch_rejects(wire.message_rejects(batch), path, batch_id)

    writer = messages.writeStream.foreachBatch(apply)
    if interval:
        return run_continuously(writer, checkpoint, interval)
    run_until_caught_up(writer, checkpoint)
    return None


def read_message_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The invalid messages kept so far."""
    return spark.read.schema(REJECTS_SCHEMA).parquet(path).drop("batch_id")


def read_upserted(spark: SparkSession, out_root: str, entity: str) -> DataFrame:
    return keyed_table.read_keyed(spark, f"{out_root}/table", table_columns(entity))


def _upsert_sql(entity: str) -> str:
    keys = ", ".join(KEYS[entity])
    return f"""
SELECT {", ".join(table_columns(entity))} FROM ({wire.decode_sql(entity)})
QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY msg_offset DESC) = 1"""


# Equivalent SQL (DuckDB): the latest valid message per key of each table.
STREAM_CUSTOMER_UPSERTS_SQL = _upsert_sql("customer")
STREAM_CARD_UPSERTS_SQL = _upsert_sql("card")
STREAM_MERCHANT_UPSERTS_SQL = _upsert_sql("merchant")
