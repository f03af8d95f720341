"""Streaming inputs: topic messages landed as Parquet files, or read from Kafka."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Landed topic messages: arrival position, topic, arrival time, raw value.
WIRE_SCHEMA = "msg_offset bigint, topic string, received_at timestamp, payload string"


def landed_messages(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream message files from a landing folder (oldest files first).

    With an explicit schema the source never infers types; the folder can be a
    pattern, and max_files_per_batch bounds a batch.
    """
    reader = spark.readStream.schema(WIRE_SCHEMA)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topics: list[str]) -> DataFrame:
    """Stream the topics from Kafka in the same shape (needs the Kafka package).

    msg_offset is the offset within the topic, which has one partition, as the producer
    creates it. Jobs that read several topics need `in_arrival_order` on top.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        F.col("offset").alias("msg_offset"),
        "topic",
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


def in_arrival_order(messages: DataFrame) -> DataFrame:
    """Messages of topics that each count their own offsets, with one order across them.

    msg_offset becomes a struct that sorts by arrival time in milliseconds, then topic,
    then the topic's own number.
    """
    order = F.struct(F.unix_millis("received_at").alias("arrived"), "topic", F.col("msg_offset").alias("number"))
    return messages.withColumn("msg_offset", order)


def run_continuously(stream_writer, checkpoint: str, interval: str = "1 second"):
    """Start a query that processes new messages every interval; returns the handle."""
    return stream_writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()


def run_until_caught_up(stream_writer, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source
    allows, then stop. The checkpoint makes a later run resume where this one ended."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
