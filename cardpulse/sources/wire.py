"""Topic messages: strict decoding with a rejects table, and publishing.

A message value is one JSON object. Decoding parses it once into a VARIANT
(JVM-side, keeps JSON types), so "a quoted number is not a number" and "a
JSON null is not a value" are checked exactly, without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.columns import behind_barrier, evaluation_barrier, to_cents
from cardpulse.sources.csv_ingest import ingest_sql

TOPICS = {
    "transaction": "transactions",
    "card": "cards",
    "customer": "customers",
    "merchant": "merchants",
}

# Wire schema of each topic, in field order: (wire field, JSON kind, column,
# conversion). Kinds: long (64-bit integer), int (32-bit integer), number,
# string. Every field is required and must not be JSON null.
WIRE_FIELDS: dict[str, list[tuple[str, str, str, str]]] = {
    "transaction": [
        ("txId", "long", "tx_id", "long"),
        ("customerId", "long", "customer_id", "long"),
        ("merchantId", "long", "merchant_id", "long"),
        ("status", "string", "status", "string"),
        ("timestamp", "long", "event_time", "epoch_ms"),
        ("invoiceNum", "string", "invoice_no", "string"),
        ("invoiceAmount", "number", "amount", "money"),
        ("segment", "string", "segment", "string"),
    ],
    "card": [
        ("cardId", "long", "card_id", "long"),
        ("customerId", "long", "customer_id", "long"),
        ("bank", "string", "bank", "string"),
        ("type", "string", "card_type", "string"),
        ("valid_month", "int", "valid_month", "int"),
        ("valid_year", "int", "valid_year", "int"),
        ("expiryMonth", "int", "expiry_month", "int"),
        ("expiryYear", "int", "expiry_year", "int"),
        ("cardNum", "string", "card_number", "string"),
        ("cardLimit", "number", "card_limit", "money"),
    ],
    "customer": [
        ("customerId", "long", "customer_id", "long"),
        ("customerName", "string", "name", "string"),
        ("mobileNumber", "long", "mobile_number", "digits"),
        ("gender", "string", "gender", "string"),
        ("title", "string", "title", "string"),
        ("martial_status", "string", "marital_status", "string"),
        ("bithDate", "long", "birth_date", "epoch_ms_date"),
        ("email", "string", "email", "string"),
        ("address", "string", "address", "string"),
        ("state", "string", "state", "string"),
        ("country", "string", "country", "string"),
        ("pincode", "int", "pincode", "digits"),
        ("created", "long", "created_at", "epoch_ms"),
    ],
    "merchant": [
        ("merchantId", "long", "merchant_id", "long"),
        ("taxRegNum", "string", "tax_reg_no", "string"),
        ("merchantName", "string", "name", "string"),
        ("mobileNumber", "long", "mobile_number", "digits"),
        ("startDate", "long", "started_at", "epoch_ms"),
        ("email", "string", "email", "string"),
        ("address", "string", "address", "string"),
        ("state", "string", "state", "string"),
        ("country", "string", "country", "string"),
        ("pincode", "int", "pincode", "digits"),
        ("description", "string", "description", "string"),
        ("longlat", "string", "long_lat", "string"),
    ],
}

# Epoch milliseconds that map to years 0001 to 9999.
_MIN_MS, _MAX_MS = -62135596800000, 253402300799999
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def decoded_columns(entity: str) -> list[str]:
    return ["msg_offset"] + [c for _, _, c, _ in WIRE_FIELDS[entity]]


def _get(v: Column, field: str, type_: str | None = None) -> Column:
    path = F.lit(f"$.{field}")
    return F.try_variant_get(v, path, type_) if type_ else F.variant_get(v, path, "variant")


def json_text(v: Column, field: str, kind: str = "string") -> Column:
    """JSON text of one top-level field of a parsed object; NULL when missing.

    The text tells the JSON type by its first character, which is much
    cheaper per row than building a type name. Only integers need the name as
    well: 12.0 is written as 12, and gets its decimal point back.
    """
    value = F.variant_get(v, F.lit(f"$.{field}"), "variant")
    text = F.to_json(value)
    if kind not in ("long", "int"):
        return text
    return F.when(text.rlike("^-?[0-9]+$") & (F.schema_of_variant(value) != "BIGINT"), F.concat(text, F.lit(".0"))).otherwise(text)


def is_object(payload: Column, v: Column) -> Column:
    """The payload parsed and is a JSON object."""
    return v.isNotNull() & payload.rlike(r"^\s*\{")


def kind_ok(text: Column, kind: str) -> Column:
    """Does a field's JSON text have the wire kind? (integers, numbers, strings)"""
    if kind in ("long", "int"):
        return text.rlike(r"^-?[0-9]+$")
    if kind == "number":
        return text.rlike(r"^-?[0-9]")
    if kind == "string":
        return text.startswith('"')
    raise ValueError(kind)


def _convert(v: Column, field: str, conv: str, kind: str = "long") -> Column:
    if conv == "long":
        return _get(v, field, "bigint")
    if conv == "int":
        return _get(v, field, "int")
    if conv == "string":
        return _get(v, field, "string")
    if conv == "digits":
        return _get(v, field, "int" if kind == "int" else "bigint").cast("string")
    if conv == "money":
        return to_cents(_get(v, field, "string"))
    ms = _get(v, field, "bigint")
    in_range = ms.between(_MIN_MS, _MAX_MS)
    if conv == "epoch_ms":
        return F.when(in_range, F.timestamp_millis(ms))
    if conv == "epoch_ms_date":
        return F.when(in_range, F.date_from_unix_date(F.floor(ms / 86400000).cast("int")))
    raise ValueError(conv)


def _reasons(entity: str) -> list[Column]:
    """The rules that fields of a message can break, in order; each gives a text or NULL.

    Reads the fields' JSON texts (NULL when missing, "null" for a JSON null) and
    converted values computed one step earlier, so each is extracted once per message.
    """
    checks = []
    for field, kind, col, _ in WIRE_FIELDS[entity]:
        t = F.col(f"_{entity}")[col]
        checks += [
            F.when(t.isNull(), F.lit(f"missing {field}")),
            F.when(t == "null", F.lit(f"null {field}")),
            F.when(~kind_ok(t, kind), F.lit(f"{field} is not a {kind}")),
            F.when(F.col(entity)[col].isNull(), F.lit(f"{field} out of range")),
        ]
    return checks


@dataclass
class Decoded:
    """Typed rows and rejects of one topic, both lazy views of one parse."""

    valid: DataFrame
    rejects: DataFrame


def check_messages(msgs: DataFrame, entities: list[str] = list(TOPICS)) -> DataFrame:
    """Parse the messages of some topics, each once and by the rules of its own topic.

    Gives msg_offset, topic, payload, the typed fields as a struct named like the entity,
    and a reason (NULL when valid: else the first rule it breaks). Works on a batch or a
    streaming DataFrame. Extra JSON fields are ignored; repeats are kept.
    """
    v, payload = F.col("_v"), F.col("payload")
    own = {e: F.col("topic") == TOPICS[e] for e in entities}
    rows = msgs.where(F.col("topic").isin([TOPICS[e] for e in entities])).withColumn("_v", F.try_parse_json(payload))
    columns = []
    for entity, mine in own.items():
        fields = WIRE_FIELDS[entity]
        columns += [
            F.when(mine, F.struct(*[json_text(v, field, kind).alias(col) for field, kind, col, _ in fields])).alias(f"_{entity}"),
            F.when(mine, F.struct(*[_convert(v, field, conv, kind).alias(col) for field, kind, col, conv in fields])).alias(entity),
        ]
    typed = rows.select(
        "msg_offset", "topic", "payload", v.isNotNull().alias("_parsed"), is_object(payload, v).alias("_object"), *columns, evaluation_barrier()
    )
    reason = F.coalesce(
        F.when(payload.isNull() | (payload == ""), F.lit("empty payload")),
        F.when(~F.col("_parsed"), F.lit("not valid JSON")),
        F.when(~F.col("_object"), F.lit("not a JSON object")),
        *[F.when(mine, F.coalesce(*_reasons(entity))) for entity, mine in own.items()],
    )
    return typed.select("msg_offset", "topic", "payload", *entities, behind_barrier(reason).alias("reason"))


def valid_rows(checked: DataFrame, entity: str) -> DataFrame:
    """Typed rows of one topic, from `check_messages`."""
    return checked.where(F.col("reason").isNull() & (F.col("topic") == TOPICS[entity])).select("msg_offset", f"{entity}.*")


def rejected(checked: DataFrame) -> DataFrame:
    """Invalid messages of all checked topics, with the reason."""
    return checked.where(F.col("reason").isNotNull()).select("msg_offset", "topic", "payload", "reason")


def decode_messages(msgs: DataFrame, entity: str) -> Decoded:
    """Decode one topic's messages (msg_offset, topic, payload) into typed rows."""
    checked = check_messages(msgs, [entity])
    return Decoded(valid_rows(checked, entity), rejected(checked))


def message_rejects(msgs: DataFrame) -> DataFrame:
    """Messages of all four topics that break their topic's wire schema."""
    return rejected(check_messages(msgs))


def write_decoded(msgs: DataFrame, entity: str, out_dir: str) -> Decoded:
    """Write one topic's typed rows (valid=true) and invalid messages (valid=false) in one pass; returns them as written."""
    valid = F.col("reason").isNull()
    typed = [F.when(valid, F.col(entity)[c]).alias(c) for c in decoded_columns(entity)[1:]]
    checked = check_messages(msgs, [entity])
    rows = checked.select("msg_offset", *typed, "topic", F.when(~valid, F.col("payload")).alias("payload"), "reason", valid.alias("valid"))
    rows.write.mode("errorifexists").partitionBy("valid").parquet(out_dir)
    stored = msgs.sparkSession.read.schema(rows.schema).parquet(out_dir)
    return Decoded(stored.where("valid").select(*decoded_columns(entity)), rejected(stored.where("not valid")))


# Publishing: rows to one JSON message each, fields in wire order.
def _wire_value(entity: str, df: DataFrame) -> Column:
    c = F.col
    if entity == "transaction":
        fields = [
            c("tx_id").alias("txId"),
            c("customer_id").alias("customerId"),
            c("merchant_id").alias("merchantId"),
            c("status"),
            F.unix_millis(c("event_time")).alias("timestamp"),
            c("invoice_no").alias("invoiceNum"),
            c("amount").alias("invoiceAmount"),
            c("segment"),
        ]
    elif entity == "card":
        fields = [
            c("card_id").alias("cardId"),
            c("customer_id").alias("customerId"),
            c("bank"),
            c("card_type").alias("type"),
            c("valid_month"),
            c("valid_year"),
            c("expiry_month").alias("expiryMonth"),
            c("expiry_year").alias("expiryYear"),
            c("card_number").alias("cardNum"),
            c("card_limit").alias("cardLimit"),
        ]
    elif entity == "customer":
        fields = [
            c("customer_id").alias("customerId"),
            c("name").alias("customerName"),
            c("mobile_number").alias("mobileNumber"),
            c("gender"),
            c("title"),
            c("marital_status").alias("martial_status"),
            (F.unix_date(c("birth_date")).cast("bigint") * 86400000).alias("bithDate"),
            c("email"),
            c("address"),
            c("state"),
            c("country"),
            c("pincode"),
            F.unix_millis(c("created_at")).alias("created"),
        ]
    elif entity == "merchant":
        fields = [
            c("merchant_id").alias("merchantId"),
            c("tax_reg_no").alias("taxRegNum"),
            c("name").alias("merchantName"),
            c("mobile_number").alias("mobileNumber"),
            F.unix_millis(c("started_at")).alias("startDate"),
            c("email"),
            c("address"),
            c("state"),
            c("country"),
            c("pincode"),
            c("description"),
            c("long_lat").alias("longlat"),
        ]
    else:
        raise ValueError(entity)
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    if entity in ("customer", "merchant"):
        # Numbers of any length are written from their digits, as no number type holds them all.
        return F.regexp_replace(value, '"(mobileNumber|pincode)":"0*([0-9]+)"', '"$1":$2')
    return value


def publish_events(rows: DataFrame, entity: str) -> DataFrame:
    """One message per typed row: (file_name, line_no, topic, value)."""
    return rows.select(
        "file_name", "line_no", F.lit(TOPICS[entity]).alias("topic"), _wire_value(entity, rows).alias("value")
    )


def write_messages(messages: DataFrame, path: str) -> None:
    """Write messages as text files, one folder per topic, in file and line order."""
    (
        messages.orderBy("file_name", "line_no")
        .select("topic", "value")
        .write.mode("errorifexists")
        .partitionBy("topic")
        .text(path)
    )


def send_messages(messages: DataFrame, bootstrap_servers: str) -> None:
    """Send messages to their topics with Spark's Kafka sink (needs the Kafka package)."""
    (
        messages.select("topic", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )


# Equivalent SQL (DuckDB), generated from the same field lists: the decoded
# rows of each topic and the rejects with the first rule each message breaks.
_SQL_KINDS = {
    "long": "json_type(payload, '$.{f}') IN ('UBIGINT', 'BIGINT')",
    "int": "json_type(payload, '$.{f}') IN ('UBIGINT', 'BIGINT')",
    "number": "json_type(payload, '$.{f}') IN ('UBIGINT', 'BIGINT', 'DOUBLE')",
    "string": "json_type(payload, '$.{f}') = 'VARCHAR'",
}
_SQL_CONVERSIONS = {
    "long": "TRY_CAST(json_extract_string(payload, '$.{f}') AS BIGINT)",
    "int": "TRY_CAST(json_extract_string(payload, '$.{f}') AS INTEGER)",
    "string": "json_extract_string(payload, '$.{f}')",
    "money": "TRY_CAST(round(TRY_CAST(json_extract(payload, '$.{f}')::VARCHAR AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))",
    "epoch_ms": (
        "CASE WHEN TRY_CAST(json_extract_string(payload, '$.{f}') AS BIGINT) BETWEEN -62135596800000 AND "
        "253402300799999 THEN epoch_ms(TRY_CAST(json_extract_string(payload, '$.{f}') AS BIGINT)) END"
    ),
    "epoch_ms_date": (
        "CASE WHEN TRY_CAST(json_extract_string(payload, '$.{f}') AS BIGINT) BETWEEN -62135596800000 AND "
        "253402300799999 THEN CAST(epoch_ms(TRY_CAST(json_extract_string(payload, '$.{f}') AS BIGINT)) AS DATE) END"
    ),
}


def _sql_convert(field: str, kind: str, conv: str) -> str:
    if conv == "digits":
        inner = "INTEGER" if kind == "int" else "BIGINT"
        return f"CAST(TRY_CAST(json_extract_string(payload, '$.{field}') AS {inner}) AS VARCHAR)"
    return _SQL_CONVERSIONS[conv].format(f=field)


def _sql_reason(entity: str) -> str:
    parts = [
        "WHEN payload IS NULL OR payload = '' THEN 'empty payload'",
        "WHEN NOT json_valid(payload) THEN 'not valid JSON'",
        "WHEN json_type(payload) <> 'OBJECT' THEN 'not a JSON object'",
    ]
    for field, kind, _, conv in WIRE_FIELDS[entity]:
        parts += [
            f"WHEN json_type(payload, '$.{field}') IS NULL THEN 'missing {field}'",
            f"WHEN json_type(payload, '$.{field}') = 'NULL' THEN 'null {field}'",
            f"WHEN NOT ({_SQL_KINDS[kind].format(f=field)}) THEN '{field} is not a {kind}'",
            f"WHEN ({_sql_convert(field, kind, conv)}) IS NULL THEN '{field} out of range'",
        ]
    return "CASE " + "\n  ".join(parts) + " END"


def decode_sql(entity: str) -> str:
    cols = ",\n       ".join(
        f"{_sql_convert(field, kind, conv)} AS {col}" for field, kind, col, conv in WIRE_FIELDS[entity]
    )
    return f"""
WITH m AS (SELECT msg_offset, topic, payload, {_sql_reason(entity)} AS reason
           FROM wire_msgs WHERE topic = '{TOPICS[entity]}')
SELECT msg_offset,
       {cols}
FROM m WHERE reason IS NULL"""


def _rejects_sql() -> str:
    parts = [
        f"""SELECT msg_offset, topic, payload, {_sql_reason(e)} AS reason
FROM wire_msgs WHERE topic = '{TOPICS[e]}'"""
        for e in TOPICS
    ]
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE reason IS NOT NULL"


DECODE_TRANSACTION_MESSAGES_SQL = decode_sql("transaction")
DECODE_CARD_MESSAGES_SQL = decode_sql("card")
DECODE_CUSTOMER_MESSAGES_SQL = decode_sql("customer")
DECODE_MERCHANT_MESSAGES_SQL = decode_sql("merchant")
MESSAGE_REJECTS_SQL = _rejects_sql()


def _publish_sql(entity: str) -> str:
    """Equivalent SQL (DuckDB) for publishing: the typed CSV rows as wire JSON."""

    def value(kind: str, col: str, conv: str) -> str:
        if conv == "epoch_ms":
            return f"epoch_ms({col})"
        if conv == "epoch_ms_date":
            return f"date_diff('day', DATE '1970-01-01', {col}) * 86400000"
        if conv == "digits":
            return f"TRY_CAST({col} AS BIGINT)"
        return col

    pairs = ", ".join(f"'{field}', {value(kind, col, conv)}" for field, kind, col, conv in WIRE_FIELDS[entity])
    return f"""
SELECT file_name, line_no, '{TOPICS[entity]}' AS topic, CAST(json_object({pairs}) AS VARCHAR) AS value
FROM ({ingest_sql(entity)})"""


PUBLISH_TRANSACTION_EVENTS_SQL = _publish_sql("transaction")
PUBLISH_CARD_EVENTS_SQL = _publish_sql("card")
PUBLISH_CUSTOMER_EVENTS_SQL = _publish_sql("customer")
PUBLISH_MERCHANT_EVENTS_SQL = _publish_sql("merchant")
