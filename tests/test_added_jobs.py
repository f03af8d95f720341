"""Jobs that follow up repeated and invalid payments, against their equivalent SQL."""

import pytest

from cardpulse.operators.ledger import CONFLICTING_TRANSACTIONS_SQL
from cardpulse.plans import catalog
from cardpulse.sources.wire import MESSAGE_REJECTS_SQL
from tests.conftest import assert_same, data_dir, duck


@pytest.mark.parametrize(
    "job, sql", [(catalog.conflicting_transactions, CONFLICTING_TRANSACTIONS_SQL), (catalog.stream_message_rejects, MESSAGE_REJECTS_SQL)]
)
def test_equals_sql(spark, job, sql):
    root = data_dir("sf0.001")
    assert_same(job(spark, root), duck(root), sql)


def test_archive_and_ledger_add_up(spark):
    days = catalog.archive_live_reconciliation(spark, data_dir("sf0.001")).collect()
    assert days and all(d["archive_rows"] == d["live_rows"] + d["repeated_rows"] + d["lenient_rows"] for d in days)
    assert all(d["live_amount"] == d["archive_amount"] for d in days if d["archive_rows"] == d["live_rows"])
