import os

import pytest

from strata.plans import audit
from tests.oracle import assert_same

CASES = [
    (audit.receipt_inventory_query, audit.RECEIPT_INVENTORY_SQL),
    (audit.inventory_diff_query, audit.INVENTORY_DIFF_SQL),
    (audit.transfer_verification_query, audit.TRANSFER_VERIFICATION_SQL),
    (audit.transfer_status_query, audit.TRANSFER_STATUS_SQL),
    (audit.batch_summary_query, audit.BATCH_SUMMARY_SQL),
    (audit.latest_blocks_query, audit.LATEST_BLOCKS_SQL),
    (audit.budget_status_job, audit.BUDGET_STATUS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_dir, tables, query, sql):
    folder = os.path.join(data_dir, tables)
    assert_same(query(spark, folder), folder, sql)
