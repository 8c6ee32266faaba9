import datetime as dt
import os

import pytest
from pyspark.sql import functions as F, types as T

from strata.plans import customer_views, load_reports, revenue_views
from strata.sources.sinks import fitted
from tests.oracle import assert_same

CASES = [(customer_views.customer_360_job, customer_views.CUSTOMER_360_SQL),
         (customer_views.customer_retention_job, customer_views.CUSTOMER_RETENTION_SQL),
         (load_reports.load_sla_report_job, load_reports.LOAD_SLA_SQL),
         (revenue_views.revenue_restatements_job, revenue_views.REVENUE_RESTATEMENTS_SQL),
         (revenue_views.revenue_reconciliation_job, revenue_views.REVENUE_RECONCILIATION_SQL),
         (customer_views.segment_sales_at_order_time_query, customer_views.SEGMENT_SALES_SQL),
         (customer_views.channel_attribution_query, customer_views.CHANNEL_ATTRIBUTION_SQL)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_dir, tables, query, sql):
    folder = os.path.join(data_dir, tables)
    assert_same(query(spark, folder), folder, sql)


def test_credit_of_three_touches(spark):
    """A visitor comes by ads, then by mail, and buys directly; an older visit is too old to count."""
    def visit(day, session, channel, won=0, revenue=None):
        return "A", "u", session, dt.datetime(2026, 3, 1) + dt.timedelta(day), channel, won, revenue

    sessions = spark.createDataFrame(
        [visit(-31, "s0", "Video"), visit(-30, "s1", "Ads"), visit(-1, "s2", None), visit(0, "s3", "Direct", 2, 30.0)],
        "brand string, user_pseudo_id string, session_id string, session_timestamp timestamp_ntz, "
        "traffic_source_l1 string, transactions long, revenue double")
    got = {r.channel: tuple(round(float(v), 6) for v in r[2:])
           for r in customer_views.channel_attribution(sessions).collect()}
    third = round(1 / 3, 6)
    assert got == {"Ads": (1, 30, 0, 0, third, 10), None: (0, 0, 0, 0, third, 10), "Direct": (0, 0, 1, 30, third, 10)}


def test_next_report_counts_new_days_only_and_compares(spark, sf0001, scratch):
    tables = {name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name in load_reports.HISTORIES.values()}
    half = dt.date(2026, 1, 15)
    for name, rows in tables.items():
        rows.where(F.col("ingest_date") <= half).write.parquet(f"{scratch}/{name}.parquet")
    load_reports.load_sla_report_job(spark, scratch, f"{scratch}/out")
    later = load_reports.load_sla_report_job(spark, sf0001, f"{scratch}/out")
    whole = load_reports.load_sla_report_job(spark, sf0001)
    assert sorted(map(tuple, later.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
    counted = spark.read.parquet(f"{scratch}/out/counts").where("run_no = 1")
    assert counted.agg(F.min("run_date")).first()[0] >= half - dt.timedelta(3)


def test_missing_histories_count_as_empty(spark, sf0001, scratch):
    assert load_reports.load_sla_report_job(spark, f"{scratch}/nothing").collect() == []
    spark.read.parquet(f"{sf0001}/product_history.parquet").write.parquet(f"{scratch}/product_history.parquet")
    report = load_reports.load_sla_report_job(spark, scratch)
    assert {row.entity for row in report.select("entity").distinct().collect()} == {"products"}


def test_rows_are_fitted_to_a_declared_schema(spark):
    rows = spark.createDataFrame([("7", "x", 1.0), ("seven", "y", 2.0)], "n string, more string, amount double")
    found = fitted(rows, T.StructType.fromDDL("amount decimal(8,2), n int, day date"))
    assert [tuple(row) for row in found.collect()] == [(1, 7, None), (2, None, None)]
