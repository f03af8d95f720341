"""Every job's output columns and types, as published to its users."""

from __future__ import annotations

import pytest

from cardpulse.plans import catalog
from tests.conftest import data_dir

SCHEMAS = {
    "append_new_transactions": "offset_id bigint, tx_id bigint, customer_id bigint, merchant_id bigint, status string, event_time timestamp, received_at timestamp, invoice_no string, amount decimal(18,2), segment string",
    "approx_amount_quantiles_by_bank": "bank string, rows bigint, p50 decimal(18,2), p90 decimal(18,2), p99 decimal(18,2)",
    "approx_distinct_customers_by_merchant_month": "merchant_id bigint, year int, month int, customers bigint",
    "archive_transaction_messages": "msg_offset bigint, line string",
    "bank_by_customer": "customer_id bigint, bank string, card_id bigint",
    "bank_card_totals": "bank string, amount decimal(28,2), order_count bigint",
    "bank_merchant_concentration": "bank string, amount decimal(28,2), order_count bigint, top_share_pct decimal(38,2), top_order_count bigint",
    "bank_merchant_monthly": "year int, month int, bank string, merchant_id bigint, segment string, amount decimal(28,2), order_count bigint",
    "bank_monthly_trend": "bank string, year int, month int, amount decimal(28,2), order_count bigint",
    "bank_smallest_merchants_totals": "total_amount decimal(28,2), total_order_count bigint",
    "bank_top_amounts": "bank string, amount decimal(18,2), rank int",
    "bank_top_invoices_sum": "bank string, amount decimal(28,2)",
    "bank_top_merchant_ids": "merchant_id bigint, rank int",
    "bank_top_transactions": "bank string, amount decimal(18,2), tx_id bigint, rank int",
    "bank_top_transactions_summary": "bank string, amount decimal(28,2), order_count bigint",
    "bank_totals": "bank string, amount decimal(28,2), order_count bigint",
    "card_fanout_join": "offset_id bigint, tx_id bigint, customer_id bigint, merchant_id bigint, event_time timestamp, amount decimal(18,2), segment string, card_id bigint, bank string",
    "counter_reconciliation": "day date, log_rows bigint, status_total bigint, band_total bigint, amount_rows bigint, customer_total bigint, merchant_total bigint, consistent boolean",
    "csv_rejects": "file_name string, line_no int, line string, reason string",
    "customer_counters": "customer_id bigint, success_count bigint, cancel_count bigint, upto_500 bigint, upto_1000 bigint, under_2000 bigint, from_2000 bigint",
    "customer_daily_counter_export": "customer_id bigint, day date, line string",
    "customer_daily_counters": "customer_id bigint, day date, success_count bigint, cancel_count bigint, upto_500 bigint, upto_1000 bigint, under_2000 bigint, from_2000 bigint",
    "daily_counter_export": "day date, line string",
    "daily_counters": "day date, success_count bigint, cancel_count bigint, upto_500 bigint, upto_1000 bigint, under_2000 bigint, from_2000 bigint",
    "decode_card_messages": "msg_offset bigint, card_id bigint, customer_id bigint, bank string, card_type string, valid_month int, valid_year int, expiry_month int, expiry_year int, card_number string, card_limit decimal(18,2)",
    "decode_customer_messages": "msg_offset bigint, customer_id bigint, name string, mobile_number string, gender string, title string, marital_status string, birth_date date, email string, address string, state string, country string, pincode string, created_at timestamp",
    "decode_merchant_messages": "msg_offset bigint, merchant_id bigint, tax_reg_no string, name string, mobile_number string, started_at timestamp, email string, address string, state string, country string, pincode string, description string, long_lat string",
    "decode_transaction_messages": "msg_offset bigint, tx_id bigint, customer_id bigint, merchant_id bigint, status string, event_time timestamp, invoice_no string, amount decimal(18,2), segment string",
    "dedup_transactions": "offset_id bigint, tx_id bigint, customer_id bigint, merchant_id bigint, status string, event_time timestamp, received_at timestamp, invoice_no string, amount decimal(18,2), segment string",
    "distinct_bank_merchant_amounts": "bank string, merchant_id bigint, amount decimal(18,2)",
    "enrich_transactions": "tx_id bigint, customer_id bigint, merchant_id bigint, status string, event_time timestamp, amount decimal(18,2), segment string, bank string, gender string",
    "filter_enriched_transactions": "tx_id bigint, customer_id bigint, merchant_id bigint, status string, event_time timestamp, amount decimal(18,2), segment string, bank string, gender string",
    "ingest_card_csv": "file_name string, line_no int, card_id bigint, customer_id bigint, bank string, card_type string, valid_month int, valid_year int, expiry_month int, expiry_year int, card_number string, card_limit decimal(18,2)",
    "ingest_customer_csv": "file_name string, line_no int, customer_id bigint, name string, mobile_number string, gender string, title string, marital_status string, birth_date date, email string, address string, state string, country string, pincode string, created_at timestamp",
    "ingest_merchant_csv": "file_name string, line_no int, merchant_id bigint, tax_reg_no string, name string, mobile_number string, started_at timestamp, email string, address string, state string, country string, pincode string, description string, long_lat string",
    "ingest_transaction_csv": "file_name string, line_no int, tx_id bigint, customer_id bigint, merchant_id bigint, status string, event_time timestamp, invoice_no string, amount decimal(18,2), segment string",
    "ledger_daily_counters": "day date, success_count bigint, cancel_count bigint, upto_500 bigint, upto_1000 bigint, under_2000 bigint, from_2000 bigint",
    "ledger_rollup_reconciliation": "check_name string, ledger_rows bigint, ledger_amount decimal(28,2), table_rows bigint, table_amount decimal(28,2), matches boolean",
    "merchant_counters": "merchant_id bigint, success_count bigint, cancel_count bigint, upto_500 bigint, upto_1000 bigint, under_2000 bigint, from_2000 bigint",
    "merchant_daily_counter_export": "merchant_id bigint, day date, line string",
    "merchant_daily_counters": "merchant_id bigint, day date, success_count bigint, cancel_count bigint, upto_500 bigint, upto_1000 bigint, under_2000 bigint, from_2000 bigint",
    "merchant_gender_monthly": "year int, month int, merchant_id bigint, gender string, amount decimal(28,2)",
    "merchant_gender_segment_monthly": "year int, month int, merchant_id bigint, gender string, segment string, amount decimal(28,2)",
    "merchant_profile_report": "merchant_id bigint, amount decimal(28,2), rank int, name string, state string, country string",
    "merchant_totals": "merchant_id bigint, amount decimal(28,2), order_count bigint",
    "message_rejects": "msg_offset bigint, topic string, payload string, reason string",
    "publish_card_events": "file_name string, line_no int, topic string, value string",
    "publish_customer_events": "file_name string, line_no int, topic string, value string",
    "publish_merchant_events": "file_name string, line_no int, topic string, value string",
    "publish_transaction_events": "file_name string, line_no int, topic string, value string",
    "read_transaction_archive": "msg_offset bigint, tx_id bigint, customer_id bigint, merchant_id bigint, status string, event_time timestamp, invoice_no string, amount decimal(18,2), segment string",
    "rollup_row_counts": "rollup_name string, row_count bigint",
    "stream_bank_merchant_rollup": "year int, month int, bank string, merchant_id bigint, segment string, amount decimal(28,2), order_count bigint",
    "stream_card_upserts": "msg_offset bigint, card_id bigint, bank string, customer_id bigint, card_type string, valid_month int, valid_year int, expiry_month int, expiry_year int, card_number string, card_limit decimal(18,2)",
    "stream_customer_counters": "customer_id bigint, success_count bigint, cancel_count bigint, upto_500 bigint, upto_1000 bigint, under_2000 bigint, from_2000 bigint",
    "stream_customer_upserts": "msg_offset bigint, customer_id bigint, name string, mobile_number string, gender string, title string, marital_status string, birth_date date, email string, address string, state string, country string, pincode string, created_at timestamp",
    "stream_daily_counters": "day date, success_count bigint, cancel_count bigint, upto_500 bigint, upto_1000 bigint, under_2000 bigint, from_2000 bigint",
    "stream_merchant_counters": "merchant_id bigint, success_count bigint, cancel_count bigint, upto_500 bigint, upto_1000 bigint, under_2000 bigint, from_2000 bigint",
    "stream_merchant_gender_rollup": "year int, month int, merchant_id bigint, gender string, amount decimal(28,2)",
    "stream_merchant_gender_segment_rollup": "year int, month int, merchant_id bigint, gender string, segment string, amount decimal(28,2)",
    "stream_merchant_upserts": "msg_offset bigint, merchant_id bigint, tax_reg_no string, name string, mobile_number string, started_at timestamp, email string, address string, state string, country string, pincode string, description string, long_lat string",
    "stream_transaction_ledger": "msg_offset bigint, tx_id bigint, customer_id bigint, merchant_id bigint, status string, event_time timestamp, invoice_no string, amount decimal(18,2), segment string, bank string, gender string",
    "top_banks": "bank string, amount decimal(28,2), rank int",
    "top_merchant_gender": "year int, merchant_id bigint, month int, gender string, amount decimal(28,2)",
    "top_merchant_gender_segment": "year int, merchant_id bigint, month int, gender string, segment string, amount decimal(28,2)",
    "top_merchant_months": "merchant_id bigint, month int, amount decimal(28,2), order_count bigint, rank int",
    "top_merchant_quarterly": "merchant_id bigint, period int, amount decimal(28,2)",
    "top_merchant_segment_monthly": "merchant_id bigint, segment string, month int, amount decimal(28,2)",
    "top_merchant_segment_months": "merchant_id bigint, segment string, month int, amount decimal(28,2), order_count bigint, rank int",
    "top_merchants": "merchant_id bigint, amount decimal(28,2), rank int",
    "top_merchants_per_bank": "bank string, merchant_id bigint, amount decimal(28,2), order_count bigint, rank int",
    "top_merchants_raw": "merchant_id bigint, amount decimal(28,2), rank int",
    "top_segments_per_merchant": "merchant_id bigint, segment string, amount decimal(28,2), rank int",
    "top_segments_raw": "segment string, amount decimal(28,2), rank int",
    "upsert_cards_from_feed": "feed_seq bigint, card_id bigint, bank string, customer_id bigint, card_type string, valid_month int, valid_year int, expiry_month int, expiry_year int, card_number string, card_limit decimal(18,2), received_at timestamp",
    "upsert_customers_from_feed": "feed_seq bigint, customer_id bigint, name string, mobile_number string, gender string, title string, marital_status string, birth_date date, email string, address string, state string, country string, pincode string, created_at timestamp, received_at timestamp",
    "upsert_merchants_from_feed": "feed_seq bigint, merchant_id bigint, tax_reg_no string, name string, mobile_number string, started_at timestamp, email string, address string, state string, country string, pincode string, description string, long_lat string, received_at timestamp",
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_job_schema(spark, name):
    df = getattr(catalog, name)(spark, data_dir("sf0.001"))
    assert ", ".join(f"{n} {t}" for n, t in df.dtypes) == SCHEMAS[name]
