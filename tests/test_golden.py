"""A hand-made fixture with known answers: band edges, duplicates, ties, missing dimensions, late data."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from cardpulse.functions.columns import add_calendar_keys, amount_band
from cardpulse.plans import catalog

D = Decimal

# Payments made up for the test. Customer 1 has two banks, customer 3 has no
# card, customer 4 has no customer record; arrival 7 repeats id 101 with another
# payload; arrival 9 is late, negative and from the previous year.
TXNS = [
    (1, 101, 1, 10, "SUCCESS", "2016-01-01 00:00:00", "500.00", "Books"),
    (2, 102, 1, 10, "success", "2016-01-01 12:30:00", "500.01", "Games"),
    (3, 103, 1, 10, "FAILED", "2016-01-31 23:59:59", "1000.00", "Books"),
    (4, 104, 2, 10, "NA", "2016-03-31 13:00:00", "1000.01", "Games"),
    (5, 105, 2, 20, "SUCCESS", "2016-04-01 00:00:00", "1999.99", "Books"),
    (6, 106, 3, 20, "SUCCESS", "2016-12-31 23:59:59", "2000.00", "Books"),
    (7, 101, 2, 30, "FAILED", "2016-06-01 08:00:00", "9999.00", "Tools"),
    (8, 107, 4, 30, "SUCCESS", "2016-02-29 09:00:00", "1999.99", "Tools"),
    (9, 108, 1, 30, "SUCCESS", "2015-12-31 23:59:59", "-25.00", "Tools"),
]
CARDS = [(1, 1, "Beta"), (2, 1, "Alpha"), (3, 2, "Beta"), (4, 4, "Beta")]
GENDERS = [(1, "FEMALE"), (2, "MALE"), (3, "MALE")]


def _ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


@pytest.fixture(scope="module")
def golden(spark):
    root = tempfile.mkdtemp(prefix="cardpulse-golden-")
    log = [
        (seq, tx, c, m, st, _ts(ts), _ts(ts), f"{tx:03d}-000-000", D(a), seg)
        for seq, tx, c, m, st, ts, a, seg in TXNS
    ]
    spark.createDataFrame(
        log,
        "offset_id bigint, tx_id bigint, customer_id bigint, merchant_id bigint, status string, "
        "event_time timestamp, received_at timestamp, invoice_no string, amount decimal(18,2), segment string",
    ).write.parquet(f"{root}/txn_log.parquet")
    spark.createDataFrame(
        [(i, card, cust, bank) for i, (card, cust, bank) in enumerate(CARDS)],
        "feed_seq bigint, card_id bigint, customer_id bigint, bank string",
    ).write.parquet(f"{root}/card_feed.parquet")
    spark.createDataFrame(
        [(i, cust, g) for i, (cust, g) in enumerate(GENDERS)], "feed_seq bigint, customer_id bigint, gender string"
    ).write.parquet(f"{root}/holder_feed.parquet")
    return root


def test_dedup_keeps_first_arrival(spark, golden):
    rows = {r.tx_id: r for r in catalog.dedup_transactions(spark, golden).collect()}
    assert len(rows) == 8 and rows[101].amount == D("500.00")


def test_merchant_counters(spark, golden):
    got = {r[0]: tuple(r[1:]) for r in catalog.merchant_counters(spark, golden).collect()}
    assert got == {10: (2, 2, 1, 2, 1, 0), 20: (2, 0, 0, 0, 1, 1), 30: (2, 0, 1, 0, 1, 0)}


def test_gender_rollups(spark, golden):
    mgm = catalog.merchant_gender_monthly(spark, golden).where("merchant_id = 30 AND year = 2016").collect()
    assert [(r.month, r.gender, r.amount) for r in mgm] == [(2, "UNKNOWN", D("1999.99"))]
    mgsm = catalog.merchant_gender_segment_monthly(spark, golden).where(
        "merchant_id = 10 AND year = 2016 AND month = 1"
    )
    assert sorted((r.gender, r.segment, r.amount) for r in mgsm.collect()) == [
        ("FEMALE", "Books", D("1500.00")),
        ("FEMALE", "Games", D("500.01")),
    ]


def test_top_merchants_and_ties(spark, golden):
    top = catalog.top_merchants(spark, golden, year=2016, k=5).collect()
    assert [(r.merchant_id, r.amount, r.rank) for r in top] == [
        (20, D("3999.99"), 1), (10, D("3000.02"), 2), (30, D("1999.99"), 3)
    ]
    beta = catalog.top_merchants_per_bank(spark, golden, year=2016, top_n=1).where("bank = 'Beta'").collect()
    assert [(r.merchant_id, r.rank) for r in beta] == [(20, 1)]


def test_concentration(spark, golden):
    got = {r.bank: tuple(r[1:]) for r in catalog.bank_merchant_concentration(spark, golden, 2016, 1).collect()}
    assert got == {
        "Alpha": (D("2000.01"), 3, D("100.00"), 3),
        "Beta": (D("4999.99"), 3, D("40.00"), 1),
        "UNKNOWN": (D("2000.00"), 1, D("100.00"), 1),
    }


def test_quarterly_and_monthly_grain(spark, golden):
    q = catalog.top_merchant_quarterly(spark, golden, 2016, 5).collect()
    assert sorted((r.merchant_id, r.period, r.amount) for r in q) == [
        (10, 1, D("3000.02")), (20, 2, D("1999.99")), (20, 4, D("2000.00")), (30, 1, D("1999.99"))
    ]
    m = catalog.top_merchant_quarterly(spark, golden, 2016, 5, grain="month").collect()
    assert sorted((r.merchant_id, r.period) for r in m) == [(10, 1), (10, 3), (20, 4), (20, 12), (30, 2)]


def test_card_fanout_totals(spark, golden):
    got = {r.bank: (r.amount, r.order_count) for r in catalog.bank_card_totals(spark, golden).collect()}
    assert got == {"Alpha": (D("1975.01"), 4), "Beta": (D("16974.00"), 8)}


def test_filter_with_merchant_lists(spark, golden):
    assert catalog.filter_enriched_transactions(spark, golden, 2016, None, [10, 30]).count() == 5
    assert catalog.filter_enriched_transactions(spark, golden, 2016, "Beta", [10]).count() == 1
    assert catalog.filter_enriched_transactions(spark, golden, 2016, None, []).count() == 0
    assert catalog.filter_enriched_transactions(spark, golden, 2015, None).count() == 1


def test_smallest_and_largest_merchant_slices(spark, golden):
    small = catalog.bank_smallest_merchants_totals(spark, golden, "Beta", 1).first()
    large = catalog.bank_smallest_merchants_totals(spark, golden, "Beta", 1, ascending=False).first()
    # Beta fan-out per merchant: 10 -> 3000.02 (4 rows), 20 -> 1999.99 (1), 30 -> 11973.99 (3).
    assert (small.total_amount, small.total_order_count) == (D("1999.99"), 1)
    assert (large.total_amount, large.total_order_count) == (D("11973.99"), 3)
    nobody = catalog.bank_smallest_merchants_totals(spark, golden, "Nobody", 3).first()
    assert (nobody.total_amount, nobody.total_order_count) == (None, None)


def test_band_and_calendar_helpers(spark):
    df = spark.createDataFrame(
        [(D(x), _ts("2016-02-29 23:59:59")) for x in ("500", "500.01", "1000", "1999.99", "2000", "-1")],
        "amount decimal(18,2), event_time timestamp",
    )
    bands = [r.b for r in df.select(amount_band().alias("b")).collect()]
    assert bands == ["upto_500", "upto_1000", "upto_1000", "under_2000", "from_2000", "upto_500"]
    keys = add_calendar_keys(df).first()
    assert (keys.day, keys.year, keys.quarter, keys.month) == (dt.date(2016, 2, 29), 2016, 1, 2)


def test_nested_report(spark, golden):
    rows = {r.merchant_id: r.rows for r in catalog.top_merchant_quarterly(spark, golden, 2016, nested=True).collect()}
    assert [(x.period, x.amount) for x in rows[20]] == [(2, D("1999.99")), (4, D("2000.00"))]
    assert set(rows) == {10, 20, 30}
