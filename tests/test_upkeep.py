"""Upkeep jobs: restated reports, snapshots of live tables, and repaired payments."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardpulse.operators import reports
from cardpulse.plans import catalog, restate, yearly
from cardpulse.sources import keyed_table
from cardpulse.streaming import ledger, maintenance, upserts
from cardpulse.streaming.sources import landed_messages
from tests.conftest import assert_same, data_dir, duck, norm_rows


def rows(df):
    return norm_rows(tuple(r) for r in df.collect())


@pytest.mark.parametrize("share", [0.2, 0.5, 0.9])
def test_restated_reports_equal_sql(spark, share):
    root = data_dir("odd")
    con = duck(root)
    lo, hi = con.execute("SELECT min(offset_id), max(offset_id) FROM txn_log").fetchall()[0]
    cut = int(lo + (hi - lo) * share)
    assert_same(catalog.restate_yearly_reports(spark, root, cut), con, restate.RESTATE_YEARLY_REPORTS_SQL.format(cut=cut, top_n=4))


def test_slices_add_up_and_repeats_change_nothing(spark, tmp_path):
    log, cards, holders = (spark.read.parquet(f"{data_dir('odd')}/{name}.parquet") for name in ("txn_log", "card_feed", "holder_feed"))
    tables = yearly.RollupTables(str(tmp_path / "rollups"))
    for load in (0, 1, 2, 1):
        restate.add_log_slice(spark, tables, log.where(F.col("offset_id") % 3 == load), cards, holders, load)
    again = restate.restate_yearly_reports(spark, tables, log.where("offset_id % 3 = 2"), cards, holders, 2, str(tmp_path / "again"))
    assert again.count() and not again.where("restated").count()
    # Reports read rollups whose slices are added up, not every slice once more for each report.
    assert not any(keyed_table.current_state(spark, tables.path(name)).changes for name in yearly.ROLLUP_BUILDERS)
    for name in yearly.ROLLUP_BUILDERS:
        kept = keyed_table.read_keyed(spark, tables.path(name))
        total = kept.agg(F.sum("amount")).first()[0]
        known = spark.read.parquet(tables.path("ledger")).where("event_time is not null")
        assert total == known.agg(F.sum("amount")).first()[0]
        keyed_table.compact(spark, tables.path(name))
        assert rows(keyed_table.read_keyed(spark, tables.path(name), kept.columns)) == rows(kept)
    year = yearly.year_of(spark, tables, "bank_merchant_monthly", 2016)
    assert "txn_log" not in year._jdf.queryExecution().toString()
    assert rows(catalog.bank_merchant_concentration(spark, "nowhere", 2016, stored=tables.root)) == rows(reports.bank_merchant_concentration(year))


@pytest.fixture(scope="module")
def halves():
    table = pq.read_table(f"{data_dir('odd')}/wire_msgs.parquet").sort_by("msg_offset")
    half = table.num_rows // 2
    return [table.slice(0, half), table.slice(half)]


def land(folder, part, number):
    path = os.path.join(folder, f"part-{number}.parquet")
    pq.write_table(part, path)
    os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))


def all_tables(spark, tables):
    return [rows(ledger.read_ledger(spark, tables))] + [rows(ledger.read_live_table(spark, tables, name)) for name in ledger.LIVE_TABLES]


def test_streams_go_on_from_snapshots(spark, halves):
    landing, out = (tempfile.mkdtemp(prefix="cardpulse-upkeep-") for _ in range(2))
    merchants = f"{out}/merchants"
    for number, part in enumerate(halves):
        land(landing, part, number)
        tables = ledger.stream_transaction_ledger(landed_messages(spark, landing, 1), f"{out}/ledger", f"{out}/checkpoint")
        upserts.stream_upserts(landed_messages(spark, landing, 1), "merchant", merchants, f"{out}/merchant-checkpoint")
        snapshots = maintenance.compact_live_tables(spark, tables, f"{merchants}/table")
        assert rows(snapshots) == rows(maintenance.compact_live_tables(spark, tables, f"{merchants}/table"))
    assert_same(snapshots, duck(data_dir("odd")), maintenance.COMPACT_LIVE_TABLES_SQL)
    whole = tempfile.mkdtemp(prefix="cardpulse-upkeep-")
    assert all_tables(spark, tables) == all_tables(spark, ledger.stream_transaction_ledger(landed_messages(spark, landing), whole, f"{whole}/checkpoint"))


def test_repair_moves_payments_to_their_groups(spark, halves, monkeypatch):
    landing, out = (tempfile.mkdtemp(prefix="cardpulse-upkeep-") for _ in range(2))
    for number, part in enumerate(halves):
        land(landing, part, number)
    tables = ledger.stream_transaction_ledger(landed_messages(spark, landing), out, f"{out}/checkpoint")
    totals = [ledger.read_live_table(spark, tables, name).agg(F.sum("amount")).first()[0] for name in ledger.MONTHLY_TABLES]

    def stop(*args):
        raise RuntimeError("stopped")

    # A run that stops before the ledger shows its repairs is finished by the next one.
    with monkeypatch.context() as patch:
        patch.setattr(keyed_table, "merge_latest", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            maintenance.repair_unknown_attribution(spark, tables)
    repairs = maintenance.repair_unknown_attribution(spark, tables)
    assert repairs.count()
    assert_same(repairs, duck(data_dir("odd")), maintenance.REPAIR_UNKNOWN_ATTRIBUTION_SQL)
    assert maintenance.repair_unknown_attribution(spark, tables).count() == 0
    repaired = ledger.read_ledger(spark, tables)
    for (name, delta), total in zip(list(ledger.live_deltas(repaired).items())[3:], totals, strict=True):
        live = ledger.read_live_table(spark, tables, name)
        assert rows(live) == rows(delta.select(*live.columns))
        assert live.agg(F.sum("amount")).first()[0] == total
