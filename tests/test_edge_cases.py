"""Made-up edge cases: broken and partial messages, empty input, a bank whose total is zero."""

from __future__ import annotations

import json
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from cardpulse.operators import reports, rollups
from cardpulse.sources import csv_ingest, wire
from cardpulse.streaming import ledger

MSG_SCHEMA = "msg_offset bigint, topic string, received_at timestamp, payload string"
GOOD = (
    '{"txId":1,"customerId":2,"merchantId":3,"status":"SUCCESS","timestamp":1451606400000,'
    '"invoiceNum":"i","invoiceAmount":12.345,"segment":"S"}'
)


def test_message_rules(spark):
    # Payloads made up for the test.
    cases = {
        1: GOOD,
        2: GOOD.replace('"segment":"S"}', '"segment":"S","userType":"x"}'),  # extra field: valid
        3: GOOD[:-10],  # truncated JSON
        4: GOOD.replace(',"segment":"S"', ""),  # missing field
        5: GOOD.replace('"status":"SUCCESS"', '"status":null'),  # JSON null
        6: GOOD.replace('"txId":1', '"txId":"1"'),  # quoted number
        7: GOOD.replace('"txId":1', '"txId":1.5'),  # not an integer
        8: GOOD.replace('"status":"SUCCESS"', '"status":7'),  # number where a string belongs
        9: "",
        10: None,
        11: "[1, 2]",
        12: GOOD.replace('"txId":1', '"txId":99999999999999999999'),  # beyond 64 bits
    }
    df = spark.createDataFrame([(k, "transactions", None, v) for k, v in cases.items()], MSG_SCHEMA)
    decoded = wire.decode_messages(df, "transaction")
    valid = {r.msg_offset: r for r in decoded.valid.collect()}
    assert set(valid) == {1, 2}
    assert valid[1].amount == Decimal("12.35")
    rejects = {r.msg_offset: r.reason for r in decoded.rejects.collect()}
    assert set(rejects) == set(cases) - {1, 2}
    assert all(rejects.values())
    assert "missing segment" == rejects[4] and "null status" == rejects[5]


def test_empty_inputs(spark):
    empty_msgs = spark.createDataFrame([], MSG_SCHEMA)
    assert wire.decode_messages(empty_msgs, "card").valid.count() == 0
    assert wire.message_rejects(empty_msgs).count() == 0
    empty_lines = spark.createDataFrame([], "file_name string, line_no int, line string")
    assert csv_ingest.csv_rejects(empty_lines).count() == 0
    tables = ledger.LedgerTables(tempfile.mkdtemp(prefix="cardpulse-empty-"))
    ledger.ledger_batch(spark, empty_msgs, 0, tables)
    one = spark.createDataFrame([(5, "transactions", None, GOOD)], MSG_SCHEMA)
    ledger.ledger_batch(spark, one, 1, tables)
    assert [r.tx_id for r in ledger.read_ledger(spark, tables).collect()] == [1]
    counters = ledger.read_live_table(spark, tables, "merchant_counters").collect()
    assert [(r.merchant_id, r.success_count) for r in counters] == [(3, 1)]


def test_bank_with_zero_total_has_no_share(spark):
    # Two made-up payments that cancel out.
    rows = spark.createDataFrame(
        [(1, 9, "SUCCESS", "2016-05-01 00:00:00", "100.00", "S", "Zero", "F"),
         (2, 8, "SUCCESS", "2016-05-02 00:00:00", "-100.00", "S", "Zero", "F")],
        "tx_id bigint, merchant_id bigint, status string, t string, a string, segment string, bank string, gender string",
    ).selectExpr("tx_id", "1 AS customer_id", "merchant_id", "status", "CAST(t AS TIMESTAMP) AS event_time",
                 "CAST(a AS DECIMAL(18,2)) AS amount", "segment", "bank", "gender")
    bmm = rollups.bank_merchant_monthly(rows)
    out = reports.bank_merchant_concentration(bmm, 1).collect()
    assert [(r.bank, r.amount, r.top_share_pct, r.top_order_count) for r in out] == [
        ("Zero", Decimal("0.00"), None, 1)
    ]


def test_long_digit_texts_are_published_as_integers(spark):
    # Values made up for the test; the name holds text that looks like a field.
    digits, name = "00" + "9" * 45, '"pincode":"1"'
    row = spark.createDataFrame([("f", 2, 7, name, digits, "000")], "file_name string, line_no int, merchant_id bigint, name string, mobile_number string, pincode string")
    others = [c for c, _ in csv_ingest.ENTITY_FIELDS["merchant"] if c not in row.columns]
    full = row.select("*", *[F.lit(None).cast("timestamp" if c == "started_at" else "string").alias(c) for c in others])
    message = json.loads(wire.publish_events(full, "merchant").first()["value"])
    assert (message["mobileNumber"], message["pincode"], message["merchantName"]) == (int(digits), 0, name)
