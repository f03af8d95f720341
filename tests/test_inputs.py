"""Inputs that are larger or odder than the sample tables. All rows are made up for the tests."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from cardpulse.functions.columns import to_cents
from cardpulse.operators.reports import bank_merchant_concentration
from cardpulse.plans import catalog, yearly
from cardpulse.sources import csv_ingest, wire
from tests.conftest import data_dir


def test_csv_fields_of_any_length_and_form(spark):
    long = "x, " * 70_000
    lines = [f'1,"{long}",2', '"abc"def,ab"c,d"e', '"a""b","",""""', 'a,"open, end', ""]
    rows = spark.createDataFrame(list(enumerate(lines)), "i int, line string")
    found = [r[0] for r in rows.orderBy("i").select(csv_ingest.split_fields(F.col("line"))).collect()]
    assert found == [["1", long, "2"], ["abcdef", "abc,de"], ['a"b', "", '"'], ["a", "open, end"], [""]]


def test_money_is_rounded_once(spark):
    texts = ["1.00499999999999", "1.005", "-1.005", "2", "1.0E2", "x", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").orderBy("i").select(to_cents(F.col("t")))
    assert [r[0] for r in rows.collect()] == [Decimal("1.00"), Decimal("1.01"), Decimal("-1.01"), 2, 100, None, None]
    share = spark.createDataFrame(
        [("b", 1, Decimal("51234.99"), 1), ("b", 2, Decimal("48765.01"), 1)], "bank string, merchant_id long, amount decimal(28,2), order_count long"
    )
    assert bank_merchant_concentration(share, 1).first()["top_share_pct"] == Decimal("51.23")


def test_integers_and_repeated_fields_of_messages(spark):
    body = '"customerId":2,"merchantId":3,"status":"SUCCESS","timestamp":1,"invoiceNum":"1","invoiceAmount":1.00499999999999,"segment":"s"'
    payloads = ['{"txId":12.0,' + body + "}", '{"txId":12,"extra":1,"extra":2,' + body + "}"]
    messages = spark.createDataFrame([(i, "transactions", p) for i, p in enumerate(payloads)], "msg_offset long, topic string, payload string")
    decoded = wire.decode_messages(messages, "transaction")
    assert [(r["msg_offset"], r["amount"]) for r in decoded.valid.collect()] == [(1, Decimal("1.00"))]
    assert [r["reason"] for r in decoded.rejects.collect()] == ["txId is not a long"]


def test_streams_read_a_table_of_several_files(spark, tmp_path):
    one = os.path.join(data_dir("sf0.001"))
    spark.read.parquet(f"{one}/wire_msgs.parquet").repartition(3).write.parquet(str(tmp_path / "wire_msgs.parquet"))
    for job in (catalog.archive_transaction_messages, catalog.stream_card_upserts, catalog.stream_daily_counters):
        rows = [sorted(map(str, job(spark, root).collect())) for root in (one, str(tmp_path))]
        assert rows[0] == rows[1] and rows[0]


def test_append_without_stored_rows(spark):
    root = data_dir("sf0.001")
    assert catalog.append_new_transactions(spark, root, cut=0).count() == catalog.dedup_transactions(spark, root).count()


def test_yearly_reports_read_stored_rollups(spark, tmp_path):
    root = data_dir("sf0.001")
    tables = yearly.build_rollups(spark, *(spark.read.parquet(f"{root}/{t}.parquet") for t in ("txn_log", "card_feed", "holder_feed")), str(tmp_path))
    index = catalog.yearly_rollup_reports(spark, "/no/such/folder", stored=tables.root)
    written = {r["report"]: r for r in index.collect()}
    assert len(written) == 7 and all(r["rows"] > 0 for r in written.values())
    # An amount of zero has no share, and does not stop the report.
    nothing = spark.createDataFrame([("b", 1, Decimal("0.00"), 1)], "bank string, merchant_id long, amount decimal(28,2), order_count long")
    assert bank_merchant_concentration(nothing, 1).first()["top_share_pct"] is None
