import os

import pytest

from strata.plans import checks, commerce, feeds, lakehouse, marketing, orchestration
from tests.oracle import assert_same


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_inventory_matches_sql(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    assert_same(orchestration.table_inventory_query(spark, folder), folder, orchestration.TABLE_INVENTORY_SQL)


def test_inventory_registers_and_skips_absent(spark, sf0001, scratch):
    specs = [orchestration.TableSpec("raw", "order_history", os.path.join(sf0001, "order_history.parquet")),
             orchestration.TableSpec("curated", "not_built_yet", os.path.join(scratch, "nothing_here")),
             orchestration.TableSpec("raw", "order_history", os.path.join(sf0001, "order_history.parquet"))]
    rows = {(r["layer"], r["table_name"]): r["row_count"]
            for r in orchestration.table_inventory(spark, specs).collect()}
    assert rows[("curated", "not_built_yet")] == 0
    assert rows[("raw", "order_history")] == spark.table("order_history").count() > 0
    assert len(rows) == 2


def test_preview_caps_rows_but_counts_all(spark, sf0001):
    orchestration.register_tables(spark, [orchestration.TableSpec(
        "raw", "web_sessions", os.path.join(sf0001, "web_sessions.parquet"))])
    preview, total = orchestration.preview_sql(spark, "SELECT * FROM web_sessions", max_rows=5)
    assert preview.count() == 5
    assert total.first()["total_rows"] == spark.table("web_sessions").count()


def test_export_writes_filtered_tables(spark, sf0001, scratch):
    orchestration.register_tables(spark, [orchestration.TableSpec(
        "raw", "web_sessions", os.path.join(sf0001, "web_sessions.parquet"))])
    report = orchestration.export_tables(
        spark, [orchestration.ExportSpec("raw", "web_sessions", "is_engaged_session")], scratch).first()
    assert report["row_count"] == spark.table("web_sessions").where("is_engaged_session").count()
    assert spark.read.parquet(report["location"]).count() == report["row_count"]


def test_warehouse_marts_equal_those_built_alone(spark, sf0001, scratch):
    built = {r["table_name"]: r for r in orchestration.warehouse_build(spark, sf0001, scratch).collect()}
    assert set(orchestration.MARKETING_FACTS.values()) <= set(built)
    for name, alone in [("fact_google_ads_performance", marketing.fact_google_query),
                        ("channel_performance", marketing.channel_performance_query),
                        ("marketing_summary", marketing.marketing_summary_query)]:
        table, expected = spark.read.parquet(built[name]["location"]), alone(spark, sf0001)
        assert table.count() == built[name]["row_count"] > 0
        assert table.exceptAll(expected).isEmpty() and expected.exceptAll(table).isEmpty()


def test_warehouse_reads_each_landed_history_once(spark, sf0001, scratch, monkeypatch):
    parsed = []
    for name in ("canonical_orders", "canonical_customers", "canonical_products"):
        def counted(history, name=name, parse=getattr(commerce, name)):
            parsed.append(name)
            return parse(history)
        monkeypatch.setattr(commerce, name, counted)
    built = {r["table_name"]: r["location"] for r in orchestration.warehouse_build(spark, sf0001, scratch).collect()}
    assert sorted(parsed) == ["canonical_customers", "canonical_orders", "canonical_products"]
    for name, alone in [("fact_orders", commerce.fact_orders_job), ("dim_customers", commerce.dim_customers_job),
                        ("dim_products", commerce.dim_products_query), ("check_results", checks.run_checks_job)]:
        expected = alone(spark, sf0001)
        table = spark.read.parquet(built[name]).select(*expected.columns)
        assert table.exceptAll(expected).isEmpty() and expected.exceptAll(table).isEmpty()


def test_lakehouse_tables_equal_those_built_alone(spark, sf0001, scratch):
    built = {r["table_name"]: r["location"] for r in
             orchestration.lakehouse_nightly_build(spark, sf0001, scratch).collect()}
    for name, alone in [("owner_company_match", lakehouse.owner_company_match_query),
                        ("curated_sites", feeds.site_features_upsert_job)]:
        table, expected = spark.read.parquet(built[name]), alone(spark, sf0001)
        assert table.exceptAll(expected).isEmpty() and expected.exceptAll(table).isEmpty()
    frequencies = feeds.runways_frequencies_query(spark, sf0001).where("record_type = 'frequency'")
    assert spark.read.parquet(built["frequencies"]).count() == frequencies.count()
