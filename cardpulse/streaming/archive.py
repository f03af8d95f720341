"""Transaction message archive and its lenient batch reader.

The archive copies every transaction-topic message, valid or not, into
append-only JSON-lines files holding msg_offset and the payload text
unchanged. The file sink commits each micro-batch through its own log, so a
restart from the checkpoint neither loses nor repeats a message, and readers
of the folder see committed files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.columns import behind_barrier, evaluation_barrier, to_cents
from cardpulse.sources.wire import TOPICS, is_object, json_text, kind_ok
from cardpulse.streaming.sources import run_continuously, run_until_caught_up

ARCHIVE_SCHEMA = "msg_offset bigint, line string"
# Files roll over after this many messages.
RECORDS_PER_FILE = 100_000


def archive_lines(messages: DataFrame) -> DataFrame:
    """(msg_offset, line) for every transaction message with a payload."""
    return messages.where(
        (F.col("topic") == TOPICS["transaction"]) & F.col("payload").isNotNull()
    ).select("msg_offset", F.col("payload").alias("line"))


def archive_transaction_messages(
    messages: DataFrame, archive_path: str, checkpoint: str, interval: str | None = None
):
    """Append the stream's transaction messages to the archive: until caught up,
    or every interval in the background (the query handle is returned)."""
    writer = (
        archive_lines(messages)
        .writeStream.format("json")
        .outputMode("append")
        .option("path", archive_path)
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
    )
    if interval:
        return run_continuously(writer, checkpoint, interval)
    run_until_caught_up(writer, checkpoint)
    return None


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archived (msg_offset, line) rows."""
    return spark.read.schema(ARCHIVE_SCHEMA).json(archive_path)


def scan_transaction_archive(archive: DataFrame, counts: Observation | None = None) -> DataFrame:
    """Lenient typing of archived lines for the batch counter jobs; no dedup.

    `counts` observes how many lines are kept and skipped while the rows are computed.

    Kept: JSON objects whose txId, customerId, merchantId and timestamp are
    integers and invoiceAmount a number. status, invoiceNum and segment are
    optional and become NULL when missing or not strings; other fields are
    ignored.
    """
    v = F.col("_v")

    def text(field):
        return F.col(f"_t_{field}")

    def get(field, type_):
        return F.try_variant_get(v, F.lit(f"$.{field}"), type_)

    def opt_string(field):
        return F.when(kind_ok(text(field), "string"), get(field, "string"))

    fields = ("txId", "customerId", "merchantId", "timestamp", "invoiceAmount", "status", "invoiceNum", "segment")
    keep = is_object(F.col("line"), v)
    for field in ("txId", "customerId", "merchantId", "timestamp"):
        keep = keep & F.coalesce(kind_ok(text(field), "long") & get(field, "bigint").isNotNull(), F.lit(False))
    keep = keep & F.coalesce(kind_ok(text("invoiceAmount"), "number"), F.lit(False))
    amount = to_cents(get("invoiceAmount", "string"))
    ms = get("timestamp", "bigint")
    event_time = F.when(ms.between(-62135596800000, 253402300799999), F.timestamp_millis(ms))
    keep = keep & amount.isNotNull() & event_time.isNotNull()
    with_text = archive.withColumn("_v", F.try_parse_json(F.col("line"))).select(
        "*", *[json_text(v, f, "long" if f in fields[:4] else "string").alias(f"_t_{f}") for f in fields], evaluation_barrier()
    )
    parsed = with_text.withColumn("_keep", behind_barrier(F.coalesce(keep, F.lit(False))))
    if counts:
        parsed = parsed.observe(counts, F.count_if("_keep").alias("kept"), F.count_if(~F.col("_keep")).alias("skipped"))
    return parsed.where("_keep").select(
        "msg_offset",
        get("txId", "bigint").alias("tx_id"),
        get("customerId", "bigint").alias("customer_id"),
        get("merchantId", "bigint").alias("merchant_id"),
        opt_string("status").alias("status"),
        event_time.alias("event_time"),
        opt_string("invoiceNum").alias("invoice_no"),
        amount.alias("amount"),
        opt_string("segment").alias("segment"),
    )


# Equivalent SQL (DuckDB): the archive holds every transaction message with a payload.
ARCHIVE_TRANSACTION_MESSAGES_SQL = """
SELECT msg_offset, payload AS line FROM wire_msgs WHERE topic = 'transactions' AND payload IS NOT NULL"""

# Equivalent SQL (DuckDB) for the lenient archive scan.
_INT = "json_type(line, '$.{f}') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract_string(line, '$.{f}') AS BIGINT) IS NOT NULL"
_OPT = "CASE WHEN json_type(line, '$.{f}') = 'VARCHAR' THEN json_extract_string(line, '$.{f}') END"
READ_TRANSACTION_ARCHIVE_SQL = f"""
WITH a AS (SELECT msg_offset, payload AS line FROM wire_msgs WHERE topic = 'transactions' AND payload IS NOT NULL),
o AS (SELECT * FROM a WHERE line <> '' AND json_valid(line) AND json_type(line) = 'OBJECT'),
t AS (SELECT msg_offset, line,
             TRY_CAST(json_extract_string(line, '$.timestamp') AS BIGINT) AS ms,
             TRY_CAST(round(TRY_CAST(json_extract(line, '$.invoiceAmount')::VARCHAR AS DECIMAL(38,10)), 2)
                      AS DECIMAL(18,2)) AS amount
      FROM o
      WHERE {_INT.format(f="txId")} AND {_INT.format(f="customerId")} AND {_INT.format(f="merchantId")}
        AND {_INT.format(f="timestamp")}
        AND json_type(line, '$.invoiceAmount') IN ('UBIGINT', 'BIGINT', 'DOUBLE'))
SELECT msg_offset,
       CAST(json_extract_string(line, '$.txId') AS BIGINT) AS tx_id,
       CAST(json_extract_string(line, '$.customerId') AS BIGINT) AS customer_id,
       CAST(json_extract_string(line, '$.merchantId') AS BIGINT) AS merchant_id,
       {_OPT.format(f="status")} AS status,
       epoch_ms(ms) AS event_time,
       {_OPT.format(f="invoiceNum")} AS invoice_no,
       amount,
       {_OPT.format(f="segment")} AS segment
FROM t WHERE amount IS NOT NULL AND ms BETWEEN -62135596800000 AND 253402300799999"""
