"""Feed merges, exports, archive scan, sketches, incremental loads and plan shape."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import subprocess
import sys
import tempfile
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cardpulse.functions.columns import EXPORT_COUNTER_NAMES
from cardpulse.operators import counters, ledger, rollups, sketches
from cardpulse.operators.enrich import enrich_transactions
from cardpulse.plans import catalog, feeds, yearly
from cardpulse.sources import text_export
from cardpulse.streaming import archive
from tests.conftest import assert_same, data_dir, duck

FEED_SQL = {
    "customer": ("holder_feed", feeds.LATEST_CUSTOMERS_SQL),
    "card": ("card_feed", feeds.LATEST_CARDS_SQL),
    "merchant": ("merchant_feed", feeds.LATEST_MERCHANTS_SQL),
}


@pytest.mark.parametrize("entity", list(FEED_SQL))
def test_feed_merge_is_latest_row_whatever_the_cut(spark, entity):
    root = data_dir("odd")
    table, sql = FEED_SQL[entity]
    feed = spark.read.parquet(f"{root}/{table}.parquet")
    cols = ", ".join(feeds.FEEDS[entity][1])
    lo, hi = feed.agg(F.min("feed_seq"), F.max("feed_seq")).first()
    for cut in (lo, (lo + hi) // 2, hi + 1):
        path = tempfile.mkdtemp(prefix=f"cardpulse-{entity}-") + "/t"
        got = feeds.upsert_in_two_steps(spark, feed, entity, path, cut)
        assert_same(got, duck(root), sql.format(cols=cols))


def test_daily_export_lines(spark):
    log = spark.read.parquet(f"{data_dir('odd')}/txn_log.parquet")
    daily = counters.daily_counters(log)
    path = tempfile.mkdtemp(prefix="cardpulse-export-") + "/lines"
    text_export.write_sorted_lines(text_export.daily_lines(daily), ["day"], path)
    lines = []
    for f in sorted(glob.glob(f"{path}/part-*")):
        with open(f, encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    days = [dt.datetime.strptime(x.split("\t")[0], "%d-%b-%Y").date() for x in lines]
    assert days == sorted(days) and len(days) == daily.count()
    by_day = {r.day: r for r in daily.collect()}
    for x in lines[:50]:
        label, body = x.split("\t")
        r = by_day[dt.datetime.strptime(label, "%d-%b-%Y").date()]
        assert json.loads(body) == {name: r[ours] for name, ours in EXPORT_COUNTER_NAMES}


def test_keyed_export_line_shape(spark):
    log = spark.read.parquet(f"{data_dir('odd')}/txn_log.parquet")
    c = counters.merchant_daily_counters(log)
    row = text_export.keyed_daily_lines(c, "merchant_id", "merchantKey").first()
    key, body = row.line.split("\t")
    assert json.loads(key) == {"merchantKey": row.merchant_id, "date": row.day.strftime("%d-%b-%Y")}
    assert list(json.loads(body)) == [name for name, _ in EXPORT_COUNTER_NAMES]


def _py_archive_row(offset, line):
    try:
        obj = json.loads(line, parse_float=Decimal)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    ints = ("txId", "customerId", "merchantId", "timestamp")
    if not all(isinstance(obj.get(k), int) and not isinstance(obj.get(k), bool) for k in ints):
        return None
    amt = obj.get("invoiceAmount")
    if isinstance(amt, bool) or not isinstance(amt, (int, Decimal)):
        return None

    def opt(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None

    return (
        offset, obj["txId"], obj["customerId"], obj["merchantId"], opt("status"),
        dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=obj["timestamp"]), opt("invoiceNum"),
        Decimal(amt).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), opt("segment"),
    )


def test_archive_scan_matches_python(spark):
    msgs = spark.read.parquet(f"{data_dir('odd')}/wire_msgs.parquet")
    lines = archive.archive_lines(msgs)
    counts = Observation()
    scan = archive.scan_transaction_archive(lines, counts)
    expected, skipped = [], 0
    for r in lines.collect():
        row = _py_archive_row(r.msg_offset, r.line)
        if row is None:
            skipped += 1
        else:
            expected.append(row)
    assert sorted(tuple(r) for r in scan.collect()) == sorted(expected)
    assert counts.get == {"kept": len(expected), "skipped": skipped} and skipped > 0


def test_append_new_transactions_laws(spark):
    log = spark.read.parquet(f"{data_dir('odd')}/txn_log.parquet")
    cut = catalog.append_cut(log)
    path = tempfile.mkdtemp(prefix="cardpulse-ledger-") + "/ledger"
    ledger.append_new_transactions(log.where(F.col("offset_id") < cut), path, 0)
    added = ledger.append_new_transactions(log.where(F.col("offset_id") >= cut), path, cut)
    n_added = added.count()
    again = ledger.append_new_transactions(log.where(F.col("offset_id") >= cut), path, cut)
    assert again.count() == n_added
    stored = spark.read.parquet(path).drop("load_id")
    full = ledger.dedup_transactions(log)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, full.collect()))
    con = duck(data_dir("odd"))
    assert_same(again, con, ledger.APPEND_NEW_TRANSACTIONS_SQL.format(cut=cut))


def test_distinct_customer_estimates(spark):
    led = ledger.dedup_transactions(spark.read.parquet(f"{data_dir('sf0.1')}/txn_log.parquet"))
    got = sketches.approx_distinct_customers_by_merchant_month(led)
    keys = ["merchant_id", "year", "month"]
    exact = rollups.with_year_month(led).groupBy(*keys).agg(F.count_distinct("customer_id").alias("exact"))
    both = got.join(exact, keys, "full_outer").collect()
    assert both and all(r.customers is not None and r.exact is not None for r in both)
    for r in both:
        if r.exact <= 100:
            assert r.customers == r.exact
        assert abs(r.customers - r.exact) <= 0.05 * r.exact
    assert max(r.exact for r in both) > 100


def test_amount_quantiles_within_rank_error(spark):
    root = data_dir("sf0.01")
    enriched = enrich_transactions(
        ledger.dedup_transactions(spark.read.parquet(f"{root}/txn_log.parquet")),
        spark.read.parquet(f"{root}/card_feed.parquet"),
        spark.read.parquet(f"{root}/holder_feed.parquet"),
    )
    got = {r.bank: r for r in sketches.approx_amount_quantiles_by_bank(enriched, 2016).collect()}
    rows = enriched.where(F.year("event_time") == 2016).where(F.col("amount").isNotNull())
    amounts = {}
    for r in rows.select("bank", "amount").collect():
        amounts.setdefault(r.bank, []).append(r.amount)
    assert set(got) == set(amounts)
    for bank, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[bank].rows == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[bank][col]
            positions = [i for i, x in enumerate(values) if x == v]
            assert positions, (bank, col)
            target = q * n
            assert min(abs(p - target) for p in range(positions[0], positions[-1] + 2)) <= 0.01 * n + 1


def test_reconciliations_hold(spark):
    root = data_dir("odd")
    assert all(r.matches for r in catalog.ledger_rollup_reconciliation(spark, root).collect())
    assert all(r.consistent for r in catalog.counter_reconciliation(spark, root).collect())


def test_year_scan_prunes_partitions(spark):
    root = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="cardpulse-rollups-")
    tables = yearly.build_rollups(
        spark,
        spark.read.parquet(f"{root}/txn_log.parquet"),
        spark.read.parquet(f"{root}/card_feed.parquet"),
        spark.read.parquet(f"{root}/holder_feed.parquet"),
        work,
    )
    df = yearly.year_of(spark, tables, "bank_merchant_monthly", 2016)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2016" in plan
    assert df.count() > 0
    qe = df._jdf.queryExecution()
    df.collect()
    leaves = qe.executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size()) if leaves.apply(i).getClass().getSimpleName() == "FileSourceScanExec"]
    read = [s.metrics().apply("numPartitions").value() for s in scans]
    months = len(glob.glob(f"{tables.path('bank_merchant_monthly')}/year=2016/month=*"))
    assert read == [months] and months <= 12


def test_plans_have_no_python_or_cartesian_steps(spark):
    root = data_dir("sf0.001")
    for name in ("bank_merchant_concentration", "enrich_transactions", "card_fanout_join",
                 "approx_distinct_customers_by_merchant_month", "top_merchant_segment_monthly",
                 "decode_transaction_messages", "ingest_merchant_csv"):
        plan = getattr(catalog, name)(spark, root)._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_csv_rejects_law(spark):
    root = data_dir("odd")
    rejects = catalog.csv_rejects(spark, root).groupBy(F.regexp_extract("file_name", "^([a-z]+)_", 1)).count()
    rej = {r[0]: r[1] for r in rejects.collect()}
    con = duckdb.connect()
    counts = dict(con.execute(
        f"""SELECT regexp_extract(file_name, '^([a-z]+)_', 1), count(*) FROM read_parquet('{root}/csv_lines.parquet')
            WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> '' GROUP BY 1"""
    ).fetchall())
    for kind in ("transaction", "card", "customer", "merchant"):
        valid = getattr(catalog, f"ingest_{kind}_csv")(spark, root).count()
        assert valid + rej.get(kind, 0) == counts[kind]


def test_command_line_runs_a_job():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run(
        [sys.executable, "-m", "cardpulse", "top_banks", data_dir("sf0.001"),
         "--param", "year=2017", "--param", "k=3", "--master", "local[2]"],
        cwd=repo, capture_output=True, text=True, timeout=600,
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert "|rank|" in out.stdout and out.stdout.count("\n|") == 4
