"""Runnable jobs over a data folder: one function per job, taking (spark, root).

`root` is a folder holding the input tables as `<name>.parquet`
(txn_log, wire_msgs, csv_lines, card_feed, holder_feed, merchant_feed).
Jobs that write tables put them in a fresh folder under spark.checkpoint.dir
and return a DataFrame read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardpulse import session
from cardpulse.operators import counters, enrich, ledger, rankings, reconcile, reports, sketches, warehouse
from cardpulse.operators.dimensions import bank_by_customer as _bank_by_customer
from cardpulse.plans import feeds, restate, yearly
from cardpulse.sources import csv_ingest, text_export, wire
from cardpulse.streaming import archive as stream_archive
from cardpulse.streaming import ledger as stream_ledger
from cardpulse.streaming import maintenance
from cardpulse.streaming import upserts as stream_upserts
from cardpulse.streaming.sources import WIRE_SCHEMA, landed_messages

# Default parameters of the jobs: the report year, the bank of the bank
# queries and the top-k sizes.
YEAR = 2016
BANK = "Northbridge Bank"
N = 10
K = 5
S = 5
TOP_N = 4


def _start(spark: SparkSession) -> SparkSession:
    session.configure(spark)
    session.checkpoint_root(spark)
    return spark


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return session.read_table(_start(spark), root, name)


def _log(spark, root):
    return _table(spark, root, "txn_log")


def _ledger(spark, root):
    return ledger.dedup_transactions(_log(spark, root))


def _enriched(spark, root):
    return enrich.enrich_transactions(
        _ledger(spark, root), _table(spark, root, "card_feed"), _table(spark, root, "holder_feed")
    )


def _fanout(spark, root):
    return enrich.card_fanout_join(_log(spark, root), _table(spark, root, "card_feed"))


def _rollups(spark, root, names=None, stored=None) -> yearly.RollupTables:
    """Rollups kept in the folder `stored`, or built from the log if none is named."""
    if stored:
        _start(spark)
        return yearly.RollupTables(stored)
    work = session.new_work_dir(_start(spark), "rollups")
    return yearly.build_rollups(
        spark,
        _log(spark, root),
        _table(spark, root, "card_feed"),
        _table(spark, root, "holder_feed"),
        work,
        names,
    )


def _bmm_year(spark, root, year=YEAR, stored=None):
    name = "bank_merchant_monthly"
    return yearly.year_of(spark, _rollups(spark, root, [name], stored), name, year)


# Ledger and dimensions


def dedup_transactions(spark, root):
    return _ledger(spark, root)


def bank_by_customer(spark, root):
    return _bank_by_customer(_table(spark, root, "card_feed"))


def enrich_transactions(spark, root):
    return _enriched(spark, root)


def card_fanout_join(spark, root):
    return _fanout(spark, root)


def filter_enriched_transactions(spark, root, year=YEAR, bank=BANK, merchant_ids=None):
    return enrich.filter_enriched_transactions(_enriched(spark, root), year, bank, merchant_ids)


def append_cut(log: DataFrame) -> int:
    """The offset splitting the log into a stored part and an increment (three quarters in)."""
    lo, hi = log.agg(F.min("offset_id"), F.max("offset_id")).first()
    return int(lo + (hi - lo) * 3 // 4)


def append_new_transactions(spark, root, cut=None):
    """Store the ledger of the log before the cut, then append the increment, and
    run that append again as a retry would: the load's rows are stored once."""
    log = _log(spark, root)
    cut = append_cut(log) if cut is None else cut
    path = session.new_work_dir(spark, "ledger") + "/ledger"
    ledger.append_new_transactions(log.where(F.col("offset_id") < cut), path, load_id=0)
    increment = log.where(F.col("offset_id") >= cut)
    ledger.append_new_transactions(increment, path, load_id=cut)
    return ledger.append_new_transactions(increment, path, load_id=cut)


# Counters


def daily_counters(spark, root):
    return counters.daily_counters(_log(spark, root))


def customer_daily_counters(spark, root):
    return counters.customer_daily_counters(_log(spark, root))


def merchant_daily_counters(spark, root):
    return counters.merchant_daily_counters(_log(spark, root))


def customer_counters(spark, root):
    return counters.customer_counters(_ledger(spark, root))


def merchant_counters(spark, root):
    return counters.merchant_counters(_ledger(spark, root))


def ledger_daily_counters(spark, root):
    return counters.daily_counters(_ledger(spark, root))


# Rollups (built, written partitioned by year and month, and read back)


def bank_merchant_monthly(spark, root):
    tables = _rollups(spark, root, ["bank_merchant_monthly"])
    return yearly.rollups.scan_rollup(spark, tables.path("bank_merchant_monthly"), "bank_merchant_monthly")


def merchant_gender_monthly(spark, root):
    tables = _rollups(spark, root, ["merchant_gender_monthly"])
    return yearly.rollups.scan_rollup(spark, tables.path("merchant_gender_monthly"), "merchant_gender_monthly")


def merchant_gender_segment_monthly(spark, root):
    name = "merchant_gender_segment_monthly"
    tables = _rollups(spark, root, [name])
    return yearly.rollups.scan_rollup(spark, tables.path(name), name)


# Yearly rankings and reports. Each can read rollups that are kept in a folder (`stored`).


def bank_totals(spark, root, year=YEAR, stored=None):
    return rankings.bank_totals(_bmm_year(spark, root, year, stored))


def merchant_totals(spark, root, year=YEAR, stored=None):
    return rankings.merchant_totals(_bmm_year(spark, root, year, stored))


def top_banks(spark, root, year=YEAR, k=K, stored=None):
    return rankings.top_banks(_bmm_year(spark, root, year, stored), k)


def top_merchants(spark, root, year=YEAR, k=K, stored=None):
    return rankings.top_merchants(_bmm_year(spark, root, year, stored), k)


def top_merchants_per_bank(spark, root, year=YEAR, top_n=TOP_N, stored=None):
    return rankings.top_merchants_per_bank(_bmm_year(spark, root, year, stored), top_n)


def top_segments_per_merchant(spark, root, year=YEAR, k=K, s=S, stored=None):
    return rankings.top_segments_per_merchant(_bmm_year(spark, root, year, stored), k, s)


def rollup_row_counts(spark, root, year=YEAR, stored=None):
    tables = _rollups(spark, root, stored=stored)
    return rankings.rollup_row_counts(
        *(yearly.year_of(spark, tables, name, year) for name in yearly.rollups.ROLLUP_COLUMNS)
    )


def bank_merchant_concentration(spark, root, year=YEAR, top_n=TOP_N, stored=None):
    return reports.bank_merchant_concentration(_bmm_year(spark, root, year, stored), top_n)


def top_merchant_quarterly(spark, root, year=YEAR, k=K, grain="quarter", nested=False, stored=None):
    """Flat (merchant_id, period, amount) rows, or one row per merchant with its
    periods as a sorted list when nested."""
    out = reports.top_merchant_quarterly(_bmm_year(spark, root, year, stored), k, grain)
    return reports.nest_by_merchant(out, ["period", "amount"]) if nested else out


def top_merchant_segment_monthly(spark, root, year=YEAR, k=K, s=S, nested=False, stored=None):
    """Flat (merchant_id, segment, month, amount) rows, or nested per merchant."""
    out = reports.top_merchant_segment_monthly(_bmm_year(spark, root, year, stored), k, s)
    return reports.nest_by_merchant(out, ["segment", "month", "amount"]) if nested else out


def top_merchant_gender(spark, root, year=YEAR, k=K, stored=None):
    tables = _rollups(spark, root, ["merchant_gender_monthly", "bank_merchant_monthly"], stored)
    return reports.top_merchant_gender(
        yearly.year_of(spark, tables, "merchant_gender_monthly", year),
        yearly.year_of(spark, tables, "bank_merchant_monthly", year),
        k,
    )


def top_merchant_gender_segment(spark, root, year=YEAR, k=K, stored=None):
    tables = _rollups(spark, root, ["merchant_gender_segment_monthly", "bank_merchant_monthly"], stored)
    return reports.top_merchant_gender_segment(
        yearly.year_of(spark, tables, "merchant_gender_segment_monthly", year),
        yearly.year_of(spark, tables, "bank_merchant_monthly", year),
        k,
    )


def yearly_rollup_reports(spark, root, year=YEAR, stored=None):
    """Run the whole yearly job; returns the index of what it wrote (name, path, rows).

    With `stored`, a folder of rollups from an earlier build, the reports read these
    and the transaction log is left alone.
    """
    tables = _rollups(spark, root, stored=stored)
    out = session.new_work_dir(spark, "yearly-reports")
    written = yearly.write_yearly_reports(spark, tables, year, out)
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "rows"
        )
        for name, path in written.items()
    ]
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


def restate_yearly_reports(spark, root, cut=None):
    """Keep rollups of the log before the cut, then add the rest and restate the reports."""
    log, cards, holders = (_table(spark, root, name) for name in ("txn_log", "card_feed", "holder_feed"))
    if cut is None:
        lo, hi = log.agg(F.min("offset_id"), F.max("offset_id")).first()
        cut = ((lo or 0) + (hi or 0)) // 2
    work = session.new_work_dir(spark, "restate")
    tables = yearly.RollupTables(f"{work}/rollups")
    restate.add_log_slice(spark, tables, log.where(F.col("offset_id") < cut), cards, holders, 0)
    newer = log.where(F.col("offset_id") >= cut)
    return restate.restate_yearly_reports(spark, tables, newer, cards, holders, 1, f"{work}/reports")


# Approximate aggregates


def approx_distinct_customers_by_merchant_month(spark, root):
    return sketches.approx_distinct_customers_by_merchant_month(_ledger(spark, root))


def approx_amount_quantiles_by_bank(spark, root, year=YEAR):
    return sketches.approx_amount_quantiles_by_bank(_enriched(spark, root), year)


# Warehouse queries


def bank_card_totals(spark, root):
    return warehouse.bank_card_totals(_log(spark, root), bank_by_customer(spark, root))


def distinct_bank_merchant_amounts(spark, root):
    return warehouse.distinct_bank_merchant_amounts(_fanout(spark, root))


def bank_top_invoices_sum(spark, root, bank=BANK, n=N):
    return warehouse.bank_top_invoices_sum(_fanout(spark, root), bank, n)


def bank_top_transactions(spark, root, bank=BANK, n=N):
    return warehouse.bank_top_transactions(_fanout(spark, root), bank, n)


def bank_top_amounts(spark, root, bank=BANK, n=N):
    return warehouse.bank_top_amounts(_fanout(spark, root), bank, n)


def bank_top_transactions_summary(spark, root, bank=BANK, n=N):
    return warehouse.bank_top_transactions_summary(_fanout(spark, root), _log(spark, root), bank, n)


def bank_smallest_merchants_totals(spark, root, bank=BANK, n=N, ascending=True):
    return warehouse.bank_smallest_merchants_totals(_log(spark, root), bank_by_customer(spark, root), bank, n, ascending)


def bank_top_merchant_ids(spark, root, bank=BANK, n=N):
    return warehouse.bank_top_merchant_ids(_log(spark, root), bank_by_customer(spark, root), bank, n)


def top_segments_raw(spark, root, year=YEAR, n=K):
    return warehouse.top_segments_raw(_log(spark, root), year, n)


def top_merchant_months(spark, root, year=YEAR, n=K):
    return warehouse.top_merchant_months(_log(spark, root), year, n)


def top_merchants_raw(spark, root, year=YEAR, n=K):
    return warehouse.top_merchants_raw(_log(spark, root), year, n)


def top_merchant_segment_months(spark, root, year=YEAR, n=K):
    return warehouse.top_merchant_segment_months(_log(spark, root), year, n)


# Reconciliation


def ledger_rollup_reconciliation(spark, root):
    tables = _rollups(spark, root)
    led = _ledger(spark, root)
    scan = yearly.rollups.scan_rollup
    return reconcile.ledger_rollup_reconciliation(
        led,
        scan(spark, tables.path("bank_merchant_monthly"), "bank_merchant_monthly"),
        scan(spark, tables.path("merchant_gender_monthly"), "merchant_gender_monthly"),
        scan(spark, tables.path("merchant_gender_segment_monthly"), "merchant_gender_segment_monthly"),
        counters.customer_counters(led),
        counters.merchant_counters(led),
    )


def counter_reconciliation(spark, root):
    log = _log(spark, root)
    return reconcile.counter_reconciliation(
        log,
        counters.daily_counters(log),
        counters.customer_daily_counters(log),
        counters.merchant_daily_counters(log),
    )


# CSV files and topic messages


def _csv_lines(spark, root):
    return _table(spark, root, "csv_lines")


def _ingest(spark, root, entity):
    """Parse one entity's CSV lines, write typed rows and rejects side by side,
    and return the typed rows as written."""
    checked = csv_ingest.check_lines(_csv_lines(spark, root).select("file_name", "line_no", "line"), [entity])
    return csv_ingest.write_parsed(checked, entity, session.new_work_dir(spark, f"ingest-{entity}")).valid


def ingest_transaction_csv(spark, root):
    return _ingest(spark, root, "transaction")


def ingest_card_csv(spark, root):
    return _ingest(spark, root, "card")


def ingest_customer_csv(spark, root):
    return _ingest(spark, root, "customer")


def ingest_merchant_csv(spark, root):
    return _ingest(spark, root, "merchant")


def csv_rejects(spark, root):
    """Write the rejected lines of all four file kinds to their own folder and return them."""
    path = session.new_work_dir(spark, "csv-rejects") + "/rejects"
    csv_ingest.csv_rejects(_csv_lines(spark, root)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def register_csv_tables(spark, root):
    """Register the CSV file sets as SQL views and report each view's row count."""
    views = csv_ingest.register_csv_tables(spark, _csv_lines(spark, root))
    return spark.sql(
        " UNION ALL ".join(f"SELECT '{v}' AS table_name, count(*) AS row_count FROM {v}" for v in views)
    )


def _publish(spark, root, entity):
    rows = csv_ingest.parse_csv_lines(_csv_lines(spark, root), entity).valid
    messages = wire.publish_events(rows, entity)
    wire.write_messages(messages, session.new_work_dir(spark, f"publish-{entity}"))
    return messages


def publish_transaction_events(spark, root):
    return _publish(spark, root, "transaction")


def publish_card_events(spark, root):
    return _publish(spark, root, "card")


def publish_customer_events(spark, root):
    return _publish(spark, root, "customer")


def publish_merchant_events(spark, root):
    return _publish(spark, root, "merchant")


def _wire_batch(spark, root):
    """The landed messages read as a batch with the explicit message schema."""
    return _start(spark).read.schema(WIRE_SCHEMA).parquet(session.table_path(root, "wire_msgs"))


def _decode(spark, root, entity):
    """Decode one topic, write typed rows and quarantined messages side by side,
    and return the typed rows as written."""
    return wire.write_decoded(_wire_batch(spark, root), entity, session.new_work_dir(spark, f"decode-{entity}")).valid


def decode_transaction_messages(spark, root):
    return _decode(spark, root, "transaction")


def decode_card_messages(spark, root):
    return _decode(spark, root, "card")


def decode_customer_messages(spark, root):
    return _decode(spark, root, "customer")


def decode_merchant_messages(spark, root):
    return _decode(spark, root, "merchant")


def message_rejects(spark, root):
    """Write the quarantined messages of all four topics to their own folder and return them."""
    path = session.new_work_dir(spark, "message-rejects") + "/rejects"
    wire.message_rejects(_wire_batch(spark, root)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Feeds, exports, archive and streaming jobs

def _feed_upsert(spark, root, table, entity, cut=None):
    path = session.new_work_dir(_start(spark), f"{entity}-table") + "/table"
    return feeds.upsert_in_two_steps(spark, _table(spark, root, table), entity, path, cut)


def upsert_customers_from_feed(spark, root, cut=None):
    return _feed_upsert(spark, root, "holder_feed", "customer", cut)


def upsert_cards_from_feed(spark, root, cut=None):
    return _feed_upsert(spark, root, "card_feed", "card", cut)


def upsert_merchants_from_feed(spark, root, cut=None):
    return _feed_upsert(spark, root, "merchant_feed", "merchant", cut)


def _export(spark, root, lines: DataFrame, sort_cols, name):
    text_export.write_sorted_lines(lines, sort_cols, session.new_work_dir(spark, name) + "/lines")
    return lines


def daily_counter_export(spark, root):
    lines = text_export.daily_lines(counters.daily_counters(_log(spark, root)))
    return _export(spark, root, lines, ["day"], "daily-export")


def customer_daily_counter_export(spark, root):
    c = counters.customer_daily_counters(_log(spark, root))
    lines = text_export.keyed_daily_lines(c, "customer_id", "customerKey")
    return _export(spark, root, lines, ["customer_id", "day"], "customer-daily-export")


def merchant_daily_counter_export(spark, root):
    c = counters.merchant_daily_counters(_log(spark, root))
    lines = text_export.keyed_daily_lines(c, "merchant_id", "merchantKey")
    return _export(spark, root, lines, ["merchant_id", "day"], "merchant-daily-export")


def _messages(spark, root):
    """The data folder's topic messages as a stream; the table is one file or a folder of them."""
    # As a pattern the path also stands for a single file, which a stream refuses by name.
    return landed_messages(_start(spark), session.table_path(root, "wire_msgs").removesuffix("t") + "[t]")


def _archive(spark, root) -> str:
    work = session.new_work_dir(_start(spark), "archive")
    stream_archive.archive_transaction_messages(_messages(spark, root), f"{work}/lines", f"{work}/checkpoint")
    return f"{work}/lines"


def archive_transaction_messages(spark, root):
    return stream_archive.read_archive(spark, _archive(spark, root))


def read_transaction_archive(spark, root):
    """Archive the transaction messages, scan the archive leniently, and record how
    many lines were kept and skipped beside the typed rows."""
    archive_path = _archive(spark, root)
    counts = Observation()
    out = session.new_work_dir(spark, "archive-scan")
    archived = stream_archive.read_archive(spark, archive_path)
    stream_archive.scan_transaction_archive(archived, counts).write.mode("errorifexists").parquet(f"{out}/rows")
    spark.createDataFrame([counts.get], "kept bigint, skipped bigint").write.mode("errorifexists").parquet(f"{out}/line_counts")
    return spark.read.parquet(f"{out}/rows")


def _upsert_job(spark, root, entity) -> str:
    work = session.new_work_dir(_start(spark), f"stream-{entity}")
    stream_upserts.stream_upserts(_messages(spark, root), entity, work, f"{work}/checkpoint")
    return work


def _upserts(spark, root, entity):
    return stream_upserts.read_upserted(spark, _upsert_job(spark, root, entity), entity)


def stream_customer_upserts(spark, root):
    return _upserts(spark, root, "customer")


def stream_card_upserts(spark, root):
    return _upserts(spark, root, "card")


def stream_merchant_upserts(spark, root):
    return _upserts(spark, root, "merchant")


def _ledger_job(spark, root) -> stream_ledger.LedgerTables:
    work = session.new_work_dir(_start(spark), "stream-ledger")
    return stream_ledger.stream_transaction_ledger(_messages(spark, root), work, f"{work}/checkpoint")


def stream_transaction_ledger(spark, root):
    return stream_ledger.read_ledger(spark, _ledger_job(spark, root))


def compact_live_tables(spark, root):
    """Run the ledger and merchant streams, fold their tables into snapshots, and list the snapshots' rows."""
    return maintenance.compact_live_tables(spark, _ledger_job(spark, root), f"{_upsert_job(spark, root, 'merchant')}/table")


def repair_unknown_attribution(spark, root):
    """Run the ledger stream, then repair the payments whose bank or gender arrived after them."""
    return maintenance.repair_unknown_attribution(spark, _ledger_job(spark, root))


def _live(spark, root, name):
    return stream_ledger.read_live_table(spark, _ledger_job(spark, root), name)


def stream_customer_counters(spark, root):
    return _live(spark, root, "customer_counters")


def stream_merchant_counters(spark, root):
    return _live(spark, root, "merchant_counters")


def stream_daily_counters(spark, root):
    return _live(spark, root, "daily_counters")


def stream_bank_merchant_rollup(spark, root):
    return _live(spark, root, "bank_merchant_monthly")


def stream_merchant_gender_rollup(spark, root):
    return _live(spark, root, "merchant_gender_monthly")


def stream_merchant_gender_segment_rollup(spark, root):
    return _live(spark, root, "merchant_gender_segment_monthly")


def stream_message_rejects(spark, root):
    """The invalid messages of all topics, kept by a stream."""
    work = session.new_work_dir(_start(spark), "stream-rejects")
    stream_upserts.stream_message_rejects(_messages(spark, root), f"{work}/rejects", f"{work}/checkpoint")
    return stream_upserts.read_message_rejects(spark, f"{work}/rejects")


def conflicting_transactions(spark, root):
    """Transactions that were sent again with another payload."""
    return ledger.conflicting_transactions(_log(spark, root))


def archive_live_reconciliation(spark, root):
    """Per day, archived payments against the live ledger."""
    valid = decode_transaction_messages(spark, root)
    return reconcile.archive_live_reconciliation(read_transaction_archive(spark, root), stream_transaction_ledger(spark, root), valid)


# Queries added beyond the original application


def bank_monthly_trend(spark, root):
    """Monthly value and orders per bank over all years, for trend charts."""
    tables = _rollups(spark, root, ["bank_merchant_monthly"])
    name = "bank_merchant_monthly"
    return reports.bank_monthly_trend(yearly.rollups.scan_rollup(spark, tables.path(name), name))


def merchant_profile_report(spark, root, year=YEAR, k=K):
    """The year's top merchants with their current merchant record."""
    merchants = feeds.latest_rows(_table(spark, root, "merchant_feed"), "merchant")
    return reports.merchant_profile_report(_bmm_year(spark, root, year), merchants, k)
