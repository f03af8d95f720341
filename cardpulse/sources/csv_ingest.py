"""Typed rows from the four entity CSV files, with a rejects table.

Input is either a table of raw lines (file_name, line_no, line), as the
landing zone keeps them, or a folder of CSV files. Both go through the same typing rules, which are JVM-side
expressions: a line either becomes one typed row or one reject with the
first rule it failed, so per file kind valid rows plus rejects always equal
the non-empty data lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.columns import behind_barrier, evaluation_barrier, to_cents, trim_ws

# Field kinds: long and int are 64/32-bit integers written as plain digits;
# money is a plain decimal number rounded half-up to cents; timestamp is
# yyyy-MM-dd HH:mm:ss (24-hour, UTC) and date is yyyy-MM-dd, both on real
# calendar dates; digits is text of decimal digits kept with leading zeros;
# text is kept as written and trimmed_text has outer white space removed.
ENTITY_FIELDS: dict[str, list[tuple[str, str]]] = {
    "transaction": [
        ("tx_id", "long"),
        ("customer_id", "long"),
        ("merchant_id", "long"),
        ("event_time", "timestamp"),
        ("invoice_no", "trimmed_text"),
        ("amount", "money"),
        ("segment", "trimmed_text"),
    ],
    "card": [
        ("card_id", "long"),
        ("customer_id", "long"),
        ("bank", "trimmed_text"),
        ("card_type", "trimmed_text"),
        ("valid_month", "int"),
        ("valid_year", "int"),
        ("expiry_month", "int"),
        ("expiry_year", "int"),
        ("card_number", "trimmed_text"),
        ("card_limit", "money"),
    ],
    "customer": [
        ("customer_id", "long"),
        ("name", "text"),
        ("mobile_number", "digits"),
        ("gender", "text"),
        ("title", "text"),
        ("marital_status", "text"),
        ("birth_date", "date"),
        ("email", "trimmed_text"),
        ("address", "trimmed_text"),
        ("state", "trimmed_text"),
        ("country", "trimmed_text"),
        ("pincode", "digits"),
        ("created_at", "timestamp"),
    ],
    "merchant": [
        ("merchant_id", "long"),
        ("tax_reg_no", "trimmed_text"),
        ("name", "text"),
        ("mobile_number", "digits"),
        ("started_at", "timestamp"),
        ("email", "trimmed_text"),
        ("address", "trimmed_text"),
        ("state", "trimmed_text"),
        ("country", "trimmed_text"),
        ("pincode", "digits"),
        ("description", "trimmed_text"),
        ("long_lat", "trimmed_text"),
    ],
}

ENTITIES = list(ENTITY_FIELDS)

# One CSV field after its leading comma (the line gets one comma in front): plain
# characters and double-quoted runs in any order. An unterminated quote runs to the
# line end. Possessive, so the length of a field costs no stack.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|$))*+)'
# A quoted run; a quote that follows it directly stands for itself.
_QUOTED = r'"([^"]*+)(?:"(?=(")?)|$)'

# What a whole field of each kind looks like.
_PATTERNS = {
    "long": r"[+-]?[0-9]+",
    "int": r"[+-]?[0-9]+",
    "money": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)",
    "timestamp": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "digits": r"[0-9]+",
}


def entity_of(file_name: Column) -> Column:
    """File kind from the name prefix: transaction_, card_, customer_ or merchant_."""
    return F.regexp_extract(file_name, r"^(transaction|card|customer|merchant)_", 1)


def _typed(kind: str, raw: Column) -> Column:
    """Typed value of one unquoted field, or NULL when it breaks its rule."""
    if kind == "text":
        return raw
    if kind == "trimmed_text":
        return trim_ws(raw)
    # Unlike $, \\z does not also match before a last carriage return.
    ok = raw.rlike(rf"^(?:{_PATTERNS[kind]})\z")
    if kind == "long":
        value = raw.try_cast("bigint")
    elif kind == "int":
        value = raw.try_cast("int")
    elif kind == "money":
        value = to_cents(raw)
    elif kind == "timestamp":
        value = F.try_to_timestamp(raw, F.lit("yyyy-MM-dd HH:mm:ss"))
    elif kind == "date":
        value = F.to_date(F.try_to_timestamp(raw, F.lit("yyyy-MM-dd")))
    elif kind == "digits":
        value = raw
    else:
        raise ValueError(kind)
    return F.when(ok, value)


def split_fields(line: Column) -> Column:
    """Split a CSV line on commas outside double quotes and unquote each field.

    Quotes are removed wherever they stand, and a doubled quote inside a quoted run
    stands for one quote. A linear regex scan, so long descriptions stay cheap.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(raw, _unquote)


def _unquote(field: Column) -> Column:
    return F.when(field.contains('"'), F.regexp_replace(field, _QUOTED, "$1$2")).otherwise(field)


@dataclass
class Parsed:
    """Typed rows and rejects of one entity, both lazy views of `checked`.

    `checked` holds every data line once, with its typed fields as a struct named like
    the entity and a reason (NULL when valid).
    """

    valid: DataFrame
    rejects: DataFrame
    checked: DataFrame


def check_lines(lines: DataFrame, entities: list[str] = ENTITIES) -> DataFrame:
    """Parse the data lines of some entity kinds, each line once and by the rules of its own kind.

    `lines` needs file_name, line_no and line; other columns are kept. Line 1 of each
    file is its header, a NULL line_no stands for a data line. One trailing carriage
    return is removed and lines then empty are skipped.
    """
    body = F.regexp_replace(F.col("line"), "\\r\\z", "")
    rows = (
        lines.withColumn("_entity", entity_of(F.col("file_name")))
        .where(F.col("_entity").isin(entities) & F.coalesce(F.col("line_no") > 1, F.lit(True)))
        .withColumn("line", body)
        .where(F.col("line") != "")
        .withColumn("_fields", split_fields(F.col("line")))
    )
    count, reasons = F.size("_fields"), []
    typed = []
    for entity in entities:
        spec = ENTITY_FIELDS[entity]
        own = F.col("_entity") == entity
        values = F.struct(*[_typed(kind, F.get("_fields", F.lit(i))).alias(name) for i, (name, kind) in enumerate(spec)])
        typed.append(F.when(own & (count == len(spec)), values).alias(entity))
        reasons.append(F.when(own & F.col(entity).isNull(), F.concat(F.lit(f"expected {len(spec)} fields, found "), F.col("_count").cast("string"))))
        reasons += [
            F.when(own & F.col(entity)[name].isNull(), F.lit(f"bad {name} ({kind})")) for name, kind in spec if kind not in ("text", "trimmed_text")
        ]
    parsed = rows.select(*lines.columns, "_entity", count.alias("_count"), *typed, evaluation_barrier())
    return parsed.select(*lines.columns, *entities, behind_barrier(F.coalesce(*reasons)).alias("reason"))


def _fields(entity: str) -> dict[str, Column]:
    """The columns of a typed row; payments have no status in the files."""
    fields = {name: F.col(entity)[name] for name, _ in ENTITY_FIELDS[entity]}
    if entity == "transaction":
        names = list(fields)
        return {name: fields.get(name, F.lit("NA")) for name in [*names[:3], "status", *names[3:]]}
    return fields


def _rejected(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def parse_csv_lines(lines: DataFrame, entity: str) -> Parsed:
    """Parse raw CSV lines (file_name, line_no, line) of one entity kind."""
    if entity not in ENTITY_FIELDS:
        raise ValueError(f"unknown entity {entity!r}")
    checked = check_lines(lines, [entity])
    typed = [value.alias(name) for name, value in _fields(entity).items()]
    return Parsed(checked.where(F.col("reason").isNull()).select("file_name", "line_no", *typed), _rejected(checked), checked)


def csv_rejects(lines: DataFrame) -> DataFrame:
    """Rejected data lines of all four entity kinds."""
    return _rejected(check_lines(lines))


def write_parsed(checked: DataFrame, entity: str, out_dir: str) -> Parsed:
    """Write the checked lines of one kind in one pass, and return them as written.

    Typed rows are in the folder valid=true, rejected lines with their reason in valid=false.
    """
    valid = F.col("reason").isNull()
    own = [c for c in checked.columns if c not in ("line", "reason", entity)]
    typed = [F.when(valid, value).alias(name) for name, value in _fields(entity).items()]
    rows = checked.select(*own, *typed, F.when(~valid, F.col("line")).alias("line"), "reason", valid.alias("valid"))
    rows.write.mode("errorifexists").partitionBy("valid").parquet(out_dir)
    stored = checked.sparkSession.read.schema(rows.schema).parquet(out_dir)
    return Parsed(stored.where("valid").select("file_name", "line_no", *_fields(entity)), _rejected(stored.where("not valid")), stored)


def _file_lines(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """Lines of one kind's files, ended by line feeds alone, with the place where Spark's split of the file begins."""
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", f"{entity}_*").text(folder)
    return lines.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("position"),
    )


def load_csv_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load a folder of CSV files of all four kinds; returns one audit row per file.

    Writes out_dir/<kind>/valid=true with typed rows, out_dir/quarantine with rejected
    lines and a reason, and out_dir/audit. Every file is read and parsed once, in parallel
    splits. It has to begin with a header, which never makes a valid row; a quote left
    open ends with its line. Line numbers are not known and stay NULL. Files of other
    names, and files of no bytes, are left alone; one with a header only has an audit row.
    """
    audits, quarantine = [], []
    for entity in ENTITIES:
        written = write_parsed(check_lines(_file_lines(spark, folder, entity), [entity]), entity, f"{out_dir}/{entity}").checked
        rejected = written.where("not valid")
        headers = rejected.where("split_start = 0").groupBy("file_name").agg(F.min("position").alias("header"))
        rejected = rejected.join(headers, "file_name", "left").where("header is null or position != header")
        quarantine.append(rejected.select("file_name", "line_no", "line", "reason"))
        outcomes = written.where("valid").select("file_name", F.lit(1).alias("ok")).unionAll(rejected.select("file_name", F.lit(0)))
        counts = outcomes.groupBy("file_name").agg(F.count("*").alias("data_lines"), F.sum("ok").alias("valid_rows"))
        files = spark.read.format("binaryFile").option("pathGlobFilter", f"{entity}_*").load(folder)
        audits.append(files.select(F.col("_metadata.file_name").alias("file_name"), F.lit(entity).alias("kind")).join(counts, "file_name", "left"))
    reduce(DataFrame.unionAll, quarantine).write.parquet(f"{out_dir}/quarantine")
    audit = reduce(DataFrame.unionAll, audits).fillna(0, ["data_lines", "valid_rows"])
    audit.withColumn("rejected_rows", F.col("data_lines") - F.col("valid_rows")).write.parquet(f"{out_dir}/audit")
    return spark.read.parquet(f"{out_dir}/audit")


def register_csv_tables(spark: SparkSession, lines: DataFrame, prefix: str = "") -> list[str]:
    """Expose the four entity file sets as SQL temp views (typed rows and rejects).

    View names are <prefix>transactions, <prefix>cards, <prefix>customers,
    <prefix>merchants and <prefix>csv_rejects. Views are lazy: each query
    re-reads the lines it needs.
    """
    names = []
    for entity in ENTITIES:
        view = f"{prefix}{entity}s"
        parse_csv_lines(lines, entity).valid.createOrReplaceTempView(view)
        names.append(view)
    csv_rejects(lines).createOrReplaceTempView(f"{prefix}csv_rejects")
    names.append(f"{prefix}csv_rejects")
    return names


# Equivalent SQL (DuckDB), generated from the same field lists and patterns:
# typed rows of each file kind and the rejects with the first failed rule.
_SQL_BODY = "regexp_replace(line, '\\r$', '')"
_SQL_FIELDS = (
    "list_transform(regexp_extract_all(',' || body, ',(\"(?:[^\"]|\"\")*(?:\"|$)|[^,]*)', 1), "
    "lambda x: CASE WHEN starts_with(x, '\"') THEN replace(regexp_replace(x, '^\"|\"$', '', 'g'), '\"\"', '\"') "
    "ELSE x END)"
)
_SQL_TYPED = {
    "text": "{r}",
    "trimmed_text": "regexp_replace({r}, '^\\s+|\\s+$', '', 'g')",
    "long": "CASE WHEN regexp_full_match({r}, '{p}') THEN TRY_CAST({r} AS BIGINT) END",
    "int": "CASE WHEN regexp_full_match({r}, '{p}') THEN TRY_CAST({r} AS INTEGER) END",
    "money": "CASE WHEN regexp_full_match({r}, '{p}') THEN "
    "TRY_CAST(round(TRY_CAST({r} AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END",
    "timestamp": "CASE WHEN regexp_full_match({r}, '{p}') THEN try_strptime({r}, '%Y-%m-%d %H:%M:%S') END",
    "date": "CASE WHEN regexp_full_match({r}, '{p}') THEN CAST(try_strptime({r}, '%Y-%m-%d') AS DATE) END",
    "digits": "CASE WHEN regexp_full_match({r}, '{p}') THEN {r} END",
}


def _sql_typed(kind: str, i: int) -> str:
    return _SQL_TYPED[kind].format(r=f"f[{i + 1}]", p=_PATTERNS.get(kind, ""))


def _sql_checked(entity: str) -> str:
    spec = ENTITY_FIELDS[entity]
    n = len(spec)
    reasons = [f"WHEN len(f) <> {n} THEN 'expected {n} fields, found ' || len(f)"]
    for i, (name, kind) in enumerate(spec):
        if kind not in ("text", "trimmed_text"):
            reasons.append(f"WHEN ({_sql_typed(kind, i)}) IS NULL THEN 'bad {name} ({kind})'")
    typed = ",\n       ".join(
        f"CASE WHEN len(f) = {n} THEN {_sql_typed(kind, i)} END AS {name}" for i, (name, kind) in enumerate(spec)
    )
    return f"""
WITH l AS (SELECT file_name, line_no, {_SQL_BODY} AS body FROM csv_lines
           WHERE regexp_extract(file_name, '^(transaction|card|customer|merchant)_', 1) = '{entity}'
             AND line_no > 1),
p AS (SELECT file_name, line_no, body, {_SQL_FIELDS} AS f FROM l WHERE body <> ''),
c AS (SELECT file_name, line_no, body, {typed},
             CASE {" ".join(reasons)} END AS reason
      FROM p)"""


def ingest_sql(entity: str) -> str:
    names = [n for n, _ in ENTITY_FIELDS[entity]]
    if entity == "transaction":
        names = names[:3] + ["'NA' AS status"] + names[3:]
    return _sql_checked(entity) + f"\nSELECT file_name, line_no, {', '.join(names)} FROM c WHERE reason IS NULL"


def _csv_rejects_sql() -> str:
    parts = [
        "(" + _sql_checked(e) + "\nSELECT file_name, line_no, body AS line, reason FROM c WHERE reason IS NOT NULL)"
        for e in ENTITIES
    ]
    return "\nUNION ALL\n".join(parts)


INGEST_TRANSACTION_CSV_SQL = ingest_sql("transaction")
INGEST_CARD_CSV_SQL = ingest_sql("card")
INGEST_CUSTOMER_CSV_SQL = ingest_sql("customer")
INGEST_MERCHANT_CSV_SQL = ingest_sql("merchant")
CSV_REJECTS_SQL = _csv_rejects_sql()
