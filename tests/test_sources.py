"""CSV ingestion, message decoding and publishing against plain-Python versions of the rules."""

from __future__ import annotations

import csv
import datetime as dt
import json
import re
import tempfile
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from cardpulse.sources import csv_ingest, wire
from tests.conftest import data_dir

UTC = dt.timezone.utc


def _lines(folder):
    con = duckdb.connect()
    return con.execute(
        f"SELECT file_name, line_no, line FROM read_parquet('{data_dir(folder)}/csv_lines.parquet')"
    ).fetchall()


def _cents(text: str) -> Decimal:
    return Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _py_field(kind: str, raw: str):
    """Plain-Python typing of one CSV field; raises ValueError when invalid."""
    if kind == "text":
        return raw
    if kind == "trimmed_text":
        return raw.strip()
    if kind in ("long", "int"):
        if not re.fullmatch(r"[+-]?[0-9]+", raw):
            raise ValueError
        v = int(raw)
        bits = 63 if kind == "long" else 31
        if not -(2**bits) <= v < 2**bits:
            raise ValueError
        return v
    if kind == "money":
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", raw):
            raise ValueError
        return _cents(raw)
    if kind == "timestamp":
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", raw):
            raise ValueError
        return dt.datetime.strptime(raw, "%Y-%m-%d %H:%M:%S")
    if kind == "date":
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", raw):
            raise ValueError
        return dt.datetime.strptime(raw, "%Y-%m-%d").date()
    if kind == "digits":
        if not re.fullmatch(r"[0-9]+", raw):
            raise ValueError
        return raw
    raise AssertionError(kind)


def _py_parse(lines, entity):
    spec = csv_ingest.ENTITY_FIELDS[entity]
    valid, rejects = {}, set()
    for file_name, line_no, line in lines:
        if not file_name.startswith(entity + "_") or line_no == 1:
            continue
        body = line[:-1] if line.endswith("\r") else line
        if body == "":
            continue
        fields = next(csv.reader([body]))
        try:
            if len(fields) != len(spec):
                raise ValueError
            valid[(file_name, line_no)] = tuple(_py_field(k, f) for (_, k), f in zip(spec, fields))
        except ValueError:
            rejects.add((file_name, line_no))
    return valid, rejects


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("entity", csv_ingest.ENTITIES)
def test_csv_matches_python(spark, folder, entity):
    lines = _lines(folder)
    exp_valid, exp_rejects = _py_parse(lines, entity)
    parsed = csv_ingest.parse_csv_lines(spark.read.parquet(f"{data_dir(folder)}/csv_lines.parquet"), entity)
    names = [n for n, _ in csv_ingest.ENTITY_FIELDS[entity]]
    got = {(r.file_name, r.line_no): tuple(r[n] for n in names) for r in parsed.valid.collect()}
    rej = parsed.rejects.collect()
    assert {(r.file_name, r.line_no) for r in rej} == exp_rejects
    assert all(r.reason for r in rej)
    assert got == exp_valid
    if entity == "transaction":
        assert {r.status for r in parsed.valid.select("status").distinct().collect()} <= {"NA"}


def test_csv_odd_cases(spark):
    # Lines made up for the test: CRLF, quoted comma, doubled quote, empty text,
    # a short row, a non-numeric id, 30 February, a blank line and the header.
    rows = [
        ("transaction_a.csv", 1, "transaction_id,customer_id,merchant_id,timestamp,invoice_no,invoice_amount,segment\r"),
        ("transaction_a.csv", 2, '1,2,3,2016-01-01 12:30:00, 111-222-333 ,500.005,"Home, ""Decor"""\r'),
        ("transaction_a.csv", 3, "2,2,3,2016-01-01 00:00:00,x,10,"),
        ("transaction_a.csv", 4, "3,2,3,2016-01-01 00:00:00"),
        ("transaction_a.csv", 5, "x4,2,3,2016-01-01 00:00:00,x,10,s"),
        ("transaction_a.csv", 6, "5,2,3,2016-02-30 00:00:00,x,10,s"),
        ("transaction_a.csv", 7, "\r"),
        ("transaction_a.csv", 8, "6,2,3,2016-01-01 13:30:00,x,abc,s"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    parsed = csv_ingest.parse_csv_lines(lines, "transaction")
    valid = {r.line_no: r for r in parsed.valid.collect()}
    assert set(valid) == {2, 3}
    assert valid[2].segment == 'Home, "Decor"'
    assert valid[2].invoice_no == "111-222-333"
    assert valid[2].amount == Decimal("500.01")
    assert valid[2].event_time == dt.datetime(2016, 1, 1, 12, 30)
    assert valid[3].segment == ""
    assert {r.line_no for r in parsed.rejects.collect()} == {4, 5, 6, 8}


def test_one_carriage_return_is_removed(spark):
    # Lines made up for the test.
    header = "card_id,customer_id,bank,type,valid_month,valid_year,expiry_month,expiry_year,card_number,card_limit"
    card = "1,2,b,t,1,2015,1,2020,4,10"
    rows = [("card_a", 1, header), ("card_a", 2, card + "\r"), ("card_a", 3, card + "\r\r"), ("card_a", 4, "\r\r")]
    parsed = csv_ingest.parse_csv_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"), "card")
    assert [r.line_no for r in parsed.valid.collect()] == [2]
    assert {r.line_no: r.line for r in parsed.rejects.collect()} == {3: card + "\r", 4: "\r"}


def test_folder_of_csv_files(spark, tmp_path):
    """Files of all kinds, read in small splits, give the rows and rejects of their lines."""
    folder = tmp_path / "files"
    folder.mkdir()
    files = {}
    for file_name, line_no, line in sorted(_lines("odd"), key=lambda r: (r[0], r[1])):
        files.setdefault(file_name, []).append(line)
    # Made up for the test: an open quote, a file with a header only, an empty and a foreign one.
    name = next(n for n in files if n.startswith("merchant_"))
    files[name] += ['1,"open', files[name][1]]
    files |= {"card_header.csv": files[next(n for n in files if n.startswith("card_"))][:1], "card_empty.csv": [], "other.csv": ["a", "b"]}
    for file_name, lines in files.items():
        (folder / file_name).write_bytes("".join(line + "\n" for line in lines).encode())
    table = spark.createDataFrame(
        [(f, i, line) for f, lines in files.items() for i, line in enumerate(lines, 1)], "file_name string, line_no int, line string"
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    try:
        audit = {r.file_name: r for r in csv_ingest.load_csv_folder(spark, str(folder), str(tmp_path / "out")).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert set(audit) == set(files) - {"other.csv", "card_empty.csv"}
    assert tuple(audit["card_header.csv"])[1:] == ("card", 0, 0, 0)
    for entity in csv_ingest.ENTITIES:
        parsed = csv_ingest.parse_csv_lines(table, entity)
        columns = parsed.valid.drop("line_no").columns
        loaded = spark.read.parquet(str(tmp_path / "out" / entity / "valid=true")).select(*columns)
        assert sorted(map(str, loaded.collect())) == sorted(map(str, parsed.valid.select(*columns).collect()))
    rejects = csv_ingest.csv_rejects(table).select("file_name", "line", "reason").collect()
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine")).select("file_name", "line", "reason").collect()
    assert sorted(map(tuple, quarantine)) == sorted(map(tuple, rejects)) and (name, '1,"open') in {r[:2] for r in rejects}
    for file_name, row in audit.items():
        data = [line for line in files[file_name][1:] if line.removesuffix("\r")]
        assert row.data_lines == len(data) == row.valid_rows + row.rejected_rows
        assert row.rejected_rows == sum(r.file_name == file_name for r in rejects)


def test_registered_tables_hold_the_typed_rows(spark):
    lines = spark.read.parquet(f"{data_dir('odd')}/csv_lines.parquet")
    views = csv_ingest.register_csv_tables(spark, lines, "odd_")
    for view, entity in zip(views, csv_ingest.ENTITIES):
        assert sorted(map(str, spark.table(view).collect())) == sorted(map(str, csv_ingest.parse_csv_lines(lines, entity).valid.collect()))
    assert sorted(map(str, spark.table("odd_csv_rejects").collect())) == sorted(map(str, csv_ingest.csv_rejects(lines).collect()))


def _json_kind_ok(kind, v):
    if isinstance(v, bool):
        return False
    if kind == "long":
        return isinstance(v, int) and -(2**63) <= v < 2**63
    if kind == "int":
        return isinstance(v, int) and -(2**31) <= v < 2**31
    if kind == "number":
        return isinstance(v, (int, Decimal))
    if kind == "string":
        return isinstance(v, str)
    raise AssertionError(kind)


def _py_decode(msgs, entity):
    spec = wire.WIRE_FIELDS[entity]
    valid, rejects = {}, set()
    for offset, topic, payload in msgs:
        if topic != wire.TOPICS[entity]:
            continue
        try:
            obj = json.loads(payload, parse_float=Decimal) if payload else None
        except ValueError:
            obj = None
        ok = isinstance(obj, dict) and all(
            f in obj and obj[f] is not None and _json_kind_ok(k, obj[f]) for f, k, _, _ in spec
        )
        if not ok:
            rejects.add(offset)
            continue
        row = []
        for f, _, _, conv in spec:
            v = obj[f]
            if conv == "money":
                v = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            elif conv == "epoch_ms":
                v = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=v)
            elif conv == "epoch_ms_date":
                v = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=v)).date()
            elif conv == "digits":
                v = str(v)
            row.append(v)
        valid[offset] = tuple(row)
    return valid, rejects


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("entity", list(wire.TOPICS))
def test_decode_matches_python(spark, folder, entity):
    path = f"{data_dir(folder)}/wire_msgs.parquet"
    msgs = duckdb.connect().execute(f"SELECT msg_offset, topic, payload FROM read_parquet('{path}')").fetchall()
    exp_valid, exp_rejects = _py_decode(msgs, entity)
    decoded = wire.decode_messages(spark.read.parquet(path), entity)
    cols = wire.decoded_columns(entity)[1:]
    got = {r.msg_offset: tuple(r[c] for c in cols) for r in decoded.valid.collect()}
    assert {r.msg_offset for r in decoded.rejects.collect()} == exp_rejects
    assert got == exp_valid


@pytest.mark.parametrize("entity", csv_ingest.ENTITIES)
def test_publish_then_decode_round_trips(spark, entity):
    lines = spark.read.parquet(f"{data_dir('odd')}/csv_lines.parquet")
    rows = csv_ingest.parse_csv_lines(lines, entity).valid
    messages = wire.publish_events(rows, entity)
    wire_fields = [f for f, _, _, _ in wire.WIRE_FIELDS[entity]]
    for r in messages.limit(50).collect():
        assert list(json.loads(r.value)) == wire_fields
    as_wire = messages.select(
        F.concat_ws("#", "file_name", F.col("line_no").cast("string")).alias("key"),
        F.col("topic"),
        F.col("value").alias("payload"),
    ).withColumn("msg_offset", F.lit(0).cast("bigint"))
    decoded = wire.decode_messages(as_wire, entity)
    assert decoded.rejects.count() == 0
    cols = [c for c in wire.decoded_columns(entity)[1:]]
    back = sorted(tuple(r) for r in decoded.valid.select(*cols).collect())
    # Digit texts travel as JSON integers, so only their leading zeros are lost.
    digits = {c for _, _, c, conv in wire.WIRE_FIELDS[entity] if conv == "digits"}
    orig_cols = [F.col(c).cast("bigint").cast("string").alias(c) if c in digits else F.col(c) for c in cols]
    orig = sorted(tuple(r) for r in rows.select(*orig_cols).collect())
    assert back == orig
