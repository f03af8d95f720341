"""Every job with a equivalent SQL statement returns exactly what DuckDB returns."""

from __future__ import annotations

import pytest

from cardpulse.operators import counters, enrich, ledger, rankings, reports, rollups, warehouse
from cardpulse.operators.dimensions import BANK_BY_CUSTOMER_SQL
from cardpulse.operators import reconcile
from cardpulse.plans import catalog
from cardpulse.sources import csv_ingest, text_export, wire
from cardpulse.streaming import archive, upserts
from cardpulse.streaming import ledger as stream_ledger
from tests.conftest import assert_same, data_dir, duck

P = {"year": catalog.YEAR, "bank": catalog.BANK, "n": catalog.N, "k": catalog.K, "s": catalog.S,
     "top_n": catalog.TOP_N}

CASES = {
    "dedup_transactions": ledger.DEDUP_TRANSACTIONS_SQL,
    "bank_by_customer": BANK_BY_CUSTOMER_SQL,
    "enrich_transactions": enrich.ENRICH_TRANSACTIONS_SQL,
    "card_fanout_join": enrich.CARD_FANOUT_JOIN_SQL,
    "filter_enriched_transactions": enrich.FILTER_ENRICHED_TRANSACTIONS_SQL,
    "daily_counters": counters.DAILY_COUNTERS_SQL,
    "customer_daily_counters": counters.CUSTOMER_DAILY_COUNTERS_SQL,
    "merchant_daily_counters": counters.MERCHANT_DAILY_COUNTERS_SQL,
    "customer_counters": counters.CUSTOMER_COUNTERS_SQL,
    "merchant_counters": counters.MERCHANT_COUNTERS_SQL,
    "ledger_daily_counters": counters.LEDGER_DAILY_COUNTERS_SQL,
    "bank_merchant_monthly": rollups.BANK_MERCHANT_MONTHLY_SQL,
    "merchant_gender_monthly": rollups.MERCHANT_GENDER_MONTHLY_SQL,
    "merchant_gender_segment_monthly": rollups.MERCHANT_GENDER_SEGMENT_MONTHLY_SQL,
    "bank_totals": rankings.BANK_TOTALS_SQL,
    "merchant_totals": rankings.MERCHANT_TOTALS_SQL,
    "rollup_row_counts": rankings.ROLLUP_ROW_COUNTS_SQL,
    "top_banks": rankings.TOP_BANKS_SQL,
    "top_merchants": rankings.TOP_MERCHANTS_SQL,
    "top_merchants_per_bank": rankings.TOP_MERCHANTS_PER_BANK_SQL,
    "top_segments_per_merchant": rankings.TOP_SEGMENTS_PER_MERCHANT_SQL,
    "bank_merchant_concentration": reports.BANK_MERCHANT_CONCENTRATION_SQL,
    "top_merchant_quarterly": reports.TOP_MERCHANT_QUARTERLY_SQL,
    "top_merchant_segment_monthly": reports.TOP_MERCHANT_SEGMENT_MONTHLY_SQL,
    "top_merchant_gender": reports.TOP_MERCHANT_GENDER_SQL,
    "top_merchant_gender_segment": reports.TOP_MERCHANT_GENDER_SEGMENT_SQL,
    "bank_card_totals": warehouse.BANK_CARD_TOTALS_SQL,
    "distinct_bank_merchant_amounts": warehouse.DISTINCT_BANK_MERCHANT_AMOUNTS_SQL,
    "bank_top_invoices_sum": warehouse.BANK_TOP_INVOICES_SUM_SQL,
    "bank_top_transactions": warehouse.BANK_TOP_TRANSACTIONS_SQL,
    "bank_top_amounts": warehouse.BANK_TOP_AMOUNTS_SQL,
    "bank_top_transactions_summary": warehouse.BANK_TOP_TRANSACTIONS_SUMMARY_SQL,
    "bank_smallest_merchants_totals": warehouse.BANK_SMALLEST_MERCHANTS_TOTALS_SQL,
    "bank_top_merchant_ids": warehouse.BANK_TOP_MERCHANT_IDS_SQL,
    "top_segments_raw": warehouse.TOP_SEGMENTS_RAW_SQL,
    "top_merchant_months": warehouse.TOP_MERCHANT_MONTHS_SQL,
    "top_merchants_raw": warehouse.TOP_MERCHANTS_RAW_SQL,
    "top_merchant_segment_months": warehouse.TOP_MERCHANT_SEGMENT_MONTHS_SQL,
    "bank_monthly_trend": reports.BANK_MONTHLY_TREND_SQL,
    "daily_counter_export": text_export.DAILY_COUNTER_EXPORT_SQL,
    "customer_daily_counter_export": text_export.CUSTOMER_DAILY_COUNTER_EXPORT_SQL,
    "merchant_daily_counter_export": text_export.MERCHANT_DAILY_COUNTER_EXPORT_SQL,
    "counter_reconciliation": reconcile.COUNTER_RECONCILIATION_SQL,
    "ledger_rollup_reconciliation": reconcile.LEDGER_ROLLUP_RECONCILIATION_SQL,
    "archive_transaction_messages": archive.ARCHIVE_TRANSACTION_MESSAGES_SQL,
    "decode_transaction_messages": wire.DECODE_TRANSACTION_MESSAGES_SQL,
    "decode_card_messages": wire.DECODE_CARD_MESSAGES_SQL,
    "decode_customer_messages": wire.DECODE_CUSTOMER_MESSAGES_SQL,
    "decode_merchant_messages": wire.DECODE_MERCHANT_MESSAGES_SQL,
    "message_rejects": wire.MESSAGE_REJECTS_SQL,
    "ingest_transaction_csv": csv_ingest.INGEST_TRANSACTION_CSV_SQL,
    "ingest_card_csv": csv_ingest.INGEST_CARD_CSV_SQL,
    "ingest_customer_csv": csv_ingest.INGEST_CUSTOMER_CSV_SQL,
    "ingest_merchant_csv": csv_ingest.INGEST_MERCHANT_CSV_SQL,
    "csv_rejects": csv_ingest.CSV_REJECTS_SQL,
    "publish_transaction_events": wire.PUBLISH_TRANSACTION_EVENTS_SQL,
    "publish_card_events": wire.PUBLISH_CARD_EVENTS_SQL,
    "publish_customer_events": wire.PUBLISH_CUSTOMER_EVENTS_SQL,
    "publish_merchant_events": wire.PUBLISH_MERCHANT_EVENTS_SQL,
    "stream_customer_upserts": upserts.STREAM_CUSTOMER_UPSERTS_SQL,
    "stream_card_upserts": upserts.STREAM_CARD_UPSERTS_SQL,
    "stream_merchant_upserts": upserts.STREAM_MERCHANT_UPSERTS_SQL,
    "stream_transaction_ledger": stream_ledger.STREAM_TRANSACTION_LEDGER_SQL,
    "stream_customer_counters": stream_ledger.STREAM_CUSTOMER_COUNTERS_SQL,
    "stream_merchant_counters": stream_ledger.STREAM_MERCHANT_COUNTERS_SQL,
    "stream_daily_counters": stream_ledger.STREAM_DAILY_COUNTERS_SQL,
    "stream_bank_merchant_rollup": stream_ledger.STREAM_BANK_MERCHANT_ROLLUP_SQL,
    "stream_merchant_gender_rollup": stream_ledger.STREAM_MERCHANT_GENDER_ROLLUP_SQL,
    "stream_merchant_gender_segment_rollup": stream_ledger.STREAM_MERCHANT_GENDER_SEGMENT_ROLLUP_SQL,
    "read_transaction_archive": archive.READ_TRANSACTION_ARCHIVE_SQL,
    "merchant_profile_report": reports.MERCHANT_PROFILE_REPORT_SQL,
}


# Statements without parameters (their regex braces are not placeholders).
UNPARAMETERISED = {"ingest_transaction_csv", "ingest_card_csv", "ingest_customer_csv", "ingest_merchant_csv",
                   "csv_rejects", "publish_transaction_events", "publish_card_events",
                   "publish_customer_events", "publish_merchant_events", *(n for n in CASES if n.startswith("stream_")),
                   "read_transaction_archive"}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(catalog, name)(spark, root)
    sql = CASES[name] if name in UNPARAMETERISED else CASES[name].format(**P)
    assert_same(df, duck(root), sql)
