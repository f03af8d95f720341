"""Streaming jobs: any micro-batch split, restart or replay gives the batch answer."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardpulse.functions.columns import COUNTER_COLUMNS, UNKNOWN
from cardpulse.operators import counters, rollups
from cardpulse.sources import wire
from cardpulse.streaming import archive, ledger, upserts
from cardpulse.streaming.sources import landed_messages
from tests.conftest import data_dir

LIVE = list(ledger.LIVE_TABLES)


def _land(files: list, folder: str, start: int = 0) -> None:
    """Write message chunks as Parquet files with increasing modification times."""
    for i, table in enumerate(files, start=start):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def _chunks(n: int) -> list:
    table = pq.read_table(f"{data_dir('odd')}/wire_msgs.parquet").sort_by("msg_offset")
    size = -(-table.num_rows // n)
    return [table.slice(i * size, size) for i in range(n)]


def _rows(df, cols=None):
    df = df.select(*(cols or df.columns))
    return sorted(tuple(r) for r in df.collect())


def _run_ledger(spark, chunks_now: list, more: list | None = None):
    landing = tempfile.mkdtemp(prefix="cardpulse-landing-")
    out = tempfile.mkdtemp(prefix="cardpulse-ledger-")
    ckpt = os.path.join(out, "_checkpoint")
    _land(chunks_now, landing)
    tables = ledger.stream_transaction_ledger(landed_messages(spark, landing, max_files_per_batch=1), out, ckpt)
    if more:
        _land(more, landing, start=len(chunks_now))
        ledger.stream_transaction_ledger(landed_messages(spark, landing, max_files_per_batch=1), out, ckpt)
    return tables


@pytest.fixture(scope="module")
def one_batch(spark):
    return _run_ledger(spark, [pq.read_table(f"{data_dir('odd')}/wire_msgs.parquet")])


def _all_tables(spark, tables):
    out = {"ledger": _rows(ledger.read_ledger(spark, tables))}
    for name in LIVE:
        out[name] = _rows(ledger.read_live_table(spark, tables, name))
    return out


def test_split_and_restart_equal_one_batch(spark, one_batch):
    expected = _all_tables(spark, one_batch)
    assert expected["ledger"]
    split = _run_ledger(spark, _chunks(5))
    assert _all_tables(spark, split) == expected
    chunks = _chunks(4)
    restarted = _run_ledger(spark, chunks[:2], chunks[2:])
    assert _all_tables(spark, restarted) == expected


def test_replayed_batch_changes_nothing(spark):
    out = tempfile.mkdtemp(prefix="cardpulse-replay-")
    tables = ledger.LedgerTables(out)
    chunks = _chunks(3)
    batches = [spark.createDataFrame(c.to_pandas()) for c in chunks]
    ledger.ledger_batch(spark, batches[0], 0, tables)
    ledger.ledger_batch(spark, batches[1], 1, tables)
    before = _all_tables(spark, tables)
    ledger.ledger_batch(spark, batches[1], 1, tables)
    assert _all_tables(spark, tables) == before


def _python_ledger(spark):
    """Plain-Python ledger over the decoded messages: first arrival per id, bank and
    gender from the dimension messages in force at arrival."""
    msgs = spark.read.parquet(f"{data_dir('odd')}/wire_msgs.parquet")
    cards = sorted(wire.decode_messages(msgs, "card").valid.collect(), key=lambda r: r.msg_offset)
    custs = sorted(wire.decode_messages(msgs, "customer").valid.collect(), key=lambda r: r.msg_offset)
    txs = sorted(wire.decode_messages(msgs, "transaction").valid.collect(), key=lambda r: r.msg_offset)
    seen, out = set(), []
    for t in txs:
        if t.tx_id in seen:
            continue
        seen.add(t.tx_id)
        pairs = {}
        for c in cards:
            if c.msg_offset < t.msg_offset:
                pairs[(c.card_id, c.bank)] = c.customer_id
        banks = [b for (_, b), cust in pairs.items() if cust == t.customer_id]
        gender = UNKNOWN
        for c in custs:
            if c.msg_offset < t.msg_offset and c.customer_id == t.customer_id:
                gender = c.gender
        out.append(tuple(t) + (min(banks) if banks else UNKNOWN, gender))
    return sorted(out)


def test_ledger_matches_python(spark, one_batch):
    assert _rows(ledger.read_ledger(spark, one_batch)) == _python_ledger(spark)


def test_live_tables_equal_batch_over_final_ledger(spark, one_batch):
    final = ledger.read_ledger(spark, one_batch)
    batch = {
        "customer_counters": counters.customer_counters(final),
        "merchant_counters": counters.merchant_counters(final),
        "daily_counters": counters.daily_counters(final),
        "bank_merchant_monthly": rollups.bank_merchant_monthly(final),
        "merchant_gender_monthly": rollups.merchant_gender_monthly(final),
        "merchant_gender_segment_monthly": rollups.merchant_gender_segment_monthly(final),
    }
    for name, df in batch.items():
        live = ledger.read_live_table(spark, one_batch, name)
        assert _rows(live) == _rows(df, live.columns), name


def test_as_of_lookup_golden(spark):
    # Messages made up for the test. Card 1 moves from customer 7 to customer 8
    # at offset 5; customer 7's record changes gender at offset 4.
    msgs = [
        (1, "cards", '{"cardId":1,"customerId":7,"bank":"Beta","type":"V","valid_month":1,"valid_year":2015,'
            '"expiryMonth":1,"expiryYear":2020,"cardNum":"1","cardLimit":10}'),
        (2, "customers", '{"customerId":7,"customerName":"A","mobileNumber":1,"gender":"FEMALE","title":"Ms",'
            '"martial_status":"S","bithDate":0,"email":"e","address":"a","state":"s","country":"c",'
            '"pincode":1,"created":0}'),
        (3, "transactions", '{"txId":100,"customerId":7,"merchantId":9,"status":"SUCCESS","timestamp":0,'
            '"invoiceNum":"i","invoiceAmount":500,"segment":"S"}'),
        (4, "customers", '{"customerId":7,"customerName":"A","mobileNumber":1,"gender":"MALE","title":"Ms",'
            '"martial_status":"S","bithDate":0,"email":"e","address":"a","state":"s","country":"c",'
            '"pincode":1,"created":0}'),
        (5, "cards", '{"cardId":1,"customerId":8,"bank":"Beta","type":"V","valid_month":1,"valid_year":2015,'
            '"expiryMonth":1,"expiryYear":2020,"cardNum":"1","cardLimit":10}'),
        (6, "transactions", '{"txId":101,"customerId":7,"merchantId":9,"status":"x","timestamp":0,'
            '"invoiceNum":"i","invoiceAmount":2000,"segment":"S"}'),
        (7, "transactions", '{"txId":100,"customerId":7,"merchantId":9,"status":"FAILED","timestamp":0,'
            '"invoiceNum":"i","invoiceAmount":1,"segment":"S"}'),
    ]
    df = spark.createDataFrame(
        [(o, t, None, p) for o, t, p in msgs], "msg_offset bigint, topic string, received_at timestamp, payload string"
    )
    tables = ledger.LedgerTables(tempfile.mkdtemp(prefix="cardpulse-golden-"))
    ledger.ledger_batch(spark, df, 0, tables)
    got = {r.tx_id: (r.bank, r.gender, r.status) for r in ledger.read_ledger(spark, tables).collect()}
    assert got == {100: ("Beta", "FEMALE", "SUCCESS"), 101: (UNKNOWN, "MALE", "x")}
    daily = ledger.read_live_table(spark, tables, "daily_counters").collect()
    assert [tuple(r[c] for c in COUNTER_COLUMNS) for r in daily] == [(1, 1, 1, 0, 0, 1)]


@pytest.mark.parametrize("entity", ["card", "customer", "merchant"])
def test_stream_upserts_equal_latest_message(spark, entity):
    landing = tempfile.mkdtemp(prefix="cardpulse-landing-")
    out = tempfile.mkdtemp(prefix=f"cardpulse-{entity}-")
    chunks = _chunks(4)
    _land(chunks[:2], landing)
    upserts.stream_upserts(landed_messages(spark, landing, max_files_per_batch=1), entity, out, out + "/_ckpt")
    _land(chunks[2:], landing, start=2)
    upserts.stream_upserts(landed_messages(spark, landing, max_files_per_batch=1), entity, out, out + "/_ckpt")
    got = _rows(upserts.read_upserted(spark, out, entity))
    valid = wire.decode_messages(spark.read.parquet(f"{data_dir('odd')}/wire_msgs.parquet"), entity).valid
    latest = {}
    for r in sorted(valid.collect(), key=lambda r: r.msg_offset):
        latest[tuple(r[k] for k in upserts.KEYS[entity])] = r
    cols = upserts.table_columns(entity)
    assert got == sorted(tuple(r[c] for c in cols) for r in latest.values())


def test_archive_restart_keeps_every_message_once(spark):
    landing = tempfile.mkdtemp(prefix="cardpulse-landing-")
    out = tempfile.mkdtemp(prefix="cardpulse-archive-")
    chunks = _chunks(4)
    _land(chunks[:2], landing)
    archive.archive_transaction_messages(landed_messages(spark, landing, max_files_per_batch=1), out + "/lines",
                                         out + "/_ckpt")
    _land(chunks[2:], landing, start=2)
    archive.archive_transaction_messages(landed_messages(spark, landing, max_files_per_batch=1), out + "/lines",
                                         out + "/_ckpt")
    got = _rows(archive.read_archive(spark, out + "/lines"))
    msgs = spark.read.parquet(f"{data_dir('odd')}/wire_msgs.parquet")
    expected = _rows(
        msgs.where((F.col("topic") == "transactions") & F.col("payload").isNotNull()).select(
            "msg_offset", F.col("payload").alias("line")
        )
    )
    assert got == expected


def test_continuous_trigger_keeps_running_and_catches_up(spark):
    landing = tempfile.mkdtemp(prefix="cardpulse-landing-")
    out = tempfile.mkdtemp(prefix="cardpulse-merchant-")
    chunks = _chunks(2)
    _land(chunks[:1], landing)
    query = upserts.stream_upserts(
        landed_messages(spark, landing), "merchant", out, out + "/_ckpt", interval="1 second"
    )
    try:
        query.processAllAvailable()
        _land(chunks[1:], landing, start=1)
        query.processAllAvailable()
    finally:
        query.stop()
    got = _rows(upserts.read_upserted(spark, out, "merchant"))
    valid = wire.decode_messages(spark.read.parquet(f"{data_dir('odd')}/wire_msgs.parquet"), "merchant").valid
    latest = {}
    for r in sorted(valid.collect(), key=lambda r: r.msg_offset):
        latest[r.merchant_id] = r
    cols = upserts.table_columns("merchant")
    assert got == sorted(tuple(r[c] for c in cols) for r in latest.values())
