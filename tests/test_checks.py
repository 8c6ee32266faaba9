import os

import pytest

from strata.plans import checks
from tests.oracle import assert_same

CASES = [
    (checks.duplicate_order_versions, checks.DUPLICATE_ORDER_VERSIONS_SQL),
    (checks.unknown_device_categories, checks.UNKNOWN_DEVICE_CATEGORIES_SQL),
    (checks.order_date_gaps, checks.ORDER_DATE_GAPS_SQL),
    (checks.session_date_coverage, checks.SESSION_DATE_COVERAGE_SQL),
    (checks.null_keys, checks.NULL_KEYS_SQL),
    (checks.run_checks_job, checks.RUN_CHECKS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_dir, tables, query, sql):
    folder = os.path.join(data_dir, tables)
    assert_same(query(spark, folder), folder, sql)


def test_run_checks_reports_every_enabled_check(spark, sf001):
    rows = checks.run_checks(checks.CheckedTables(spark, sf001)).collect()
    assert [r["check_name"] for r in rows] == [c.name for c in checks.DEFAULT_CHECKS if c.enabled]
    dup = next(r for r in rows if r["check_name"] == "order_versions_unique")
    assert dup["failures"] == checks.duplicate_order_versions(spark, sf001).count()
