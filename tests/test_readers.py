"""Literal expectations for the readers and writers at the edges, on rows built here."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from strata.functions.jsonx import is_json_object
from strata.plans import audit, feeds, lakehouse, marketing
from strata.sources.csv_lines import csv_records, field
from strata.sources.sinks import append_run, shared_root

DAY = dt.date(2026, 1, 2)
PAYLOADS = "payload_id long, source string, ingest_date date, fetched_at timestamp, request string, body string"


def test_json_with_any_outer_white_space_is_one_document(spark):
    texts = {'{"a":1}\n': True, '\r\n\t{"a":1}\r\n': True, '{"a":1} {"b":2}': False, '{"a":1},{"b":2}': False,
             '{"a":1}] }': False, '{"a":1}}]': False, '{"a":{"a":[1]}}': True, "": False}
    df = spark.createDataFrame([(t,) for t in texts], "body string")
    assert {r.body: r.ok for r in df.select("body", is_json_object("body").alias("ok")).collect()} == texts


def test_csv_has_no_column_limit_and_keeps_blank_headers(spark):
    wide = [f"c{i}" for i in range(100)]
    lines = {"a.csv": [",".join(wide), ",".join(map(str, range(100)))], "b.csv": ["a,,b", "1,2,3"],
             "c.csv": [' a ,b', '"x, ""y""",""', ',"open', 'q"u"o,']}
    rows = [(name, n + 1, line) for name, text in lines.items() for n, line in enumerate(text)]
    records = csv_records(spark.createDataFrame(rows, "file_name string, line_no long, line string"), "%.csv")
    found = {(r.file_name, r.line_no): (r.a, r.b, r.last) for r in records.select(
        "file_name", "line_no", field("a").alias("a"), field("b").alias("b"), field("c99").alias("last")).collect()}
    assert found == {("a.csv", 2): (None, None, "99"), ("b.csv", 2): ("1", "3", None), ("c.csv", 2): ('x, "y"', "", None),
                     ("c.csv", 3): (None, '"open', None), ("c.csv", 4): ('q"u"o', None, None)}


def test_counts_written_with_a_fraction_or_exponent(spark):
    body = '{"ad_id": "7-1", "impressions": 12.0, "clicks": 1e3, "reach": 5, "spend": 1.5}'
    rows = spark.createDataFrame([("tiktok", "Velmora", DAY, DAY, body)],
                                 "feed string, brand string, date_nk date, ingest_date date, payload string")
    record = marketing.feed_records(rows, "tiktok").select("impressions", "clicks", "reach").first()
    assert tuple(record) == (12, 1000, 5)


def test_hours_nested_in_a_record_count_as_records(spark):
    hours = [(f"2026-01-02T0{h}:00", float(h)) for h in range(2)]
    measures = ", ".join(f"{name} double" for name, _ in lakehouse.WEATHER_MEASURES if name != "temperature_2m")
    records = spark.createDataFrame([("p1", hours, *[1.0] * (len(lakehouse.WEATHER_MEASURES) - 1))],
                                    f"point_id string, hourly_data array<struct<time: string, temperature_2m: double>>, {measures}")
    fact = lakehouse.fact_weather_observation(records.withColumn("temperature_2m", F.lit(None).cast("double")))
    assert sorted((r.observation_date_key, r.temperature_2m_c) for r in fact.collect()) == [(20260102, 0.0), (20260102, 1.0)]


def test_empty_loads_give_empty_results_and_reruns_only_their_own_rows(spark, scratch):
    for folder, rows in ((f"{scratch}/none", []), (f"{scratch}/one", [(1, "weather", DAY, None, "", json.dumps(
            {"point_id": "p1", "hourly": {"time": ["2026-01-01T00:00"], "temperature_2m": [4.5]}}))])):
        spark.createDataFrame(rows, PAYLOADS).write.parquet(f"{folder}/feed_payloads.parquet")
        for n in range(2):
            weather = feeds.weather_grid_ingest_job(spark, folder, out=f"{folder}/weather")
            assert weather.count() == len(rows) and "temperature_2m" in weather.columns
        assert feeds.wind_grid_ingest_job(spark, folder).count() == 0
        assert lakehouse.dim_location_job(spark, folder).columns == lakehouse.LOCATION_COLUMNS
    costs = spark.createDataFrame([("a", dt.date(2026, 6, 2), "x", 37.8)], "account_id string, usage_date date, service string, amount double")
    costs.withColumn("amount", F.col("amount").cast("decimal(18,2)")).write.parquet(f"{scratch}/one/cloud_costs.parquet")
    for _ in range(2):
        status = audit.budget_status_job(spark, f"{scratch}/one", out=f"{scratch}/budget").collect()
        assert [(r.spend_ratio, r.status) for r in status] == [(0.6, "WARNING")]


def test_photo_manifest_counts_species(spark, scratch):
    page = {"title": "File:Robin.jpg", "imageinfo": [{"url": "u", "extmetadata": {"LicenseShortName": {"value": "CC0"}}}]}
    body = json.dumps({"query": {"pages": {"1": page, "2": page}}})
    spark.createDataFrame([(1, "photos", DAY, None, "", body)], PAYLOADS).write.parquet(f"{scratch}/feed_payloads.parquet")
    assert feeds.bird_photos_job(spark, scratch, out=f"{scratch}/out").count() == 2
    manifest = spark.read.json(f"{scratch}/out/_manifests").first()
    assert (manifest.total_records, manifest.species_covered) == (2, 1)


def test_a_cluster_needs_a_shared_folder():
    class Session:
        """A stand-in for a cluster session without the setting."""
        class conf:
            get = staticmethod(lambda key, default=None: default)

        class sparkContext:
            master = "spark://host:7077"

            class _jsc:
                class sc:
                    class getCheckpointDir:
                        isDefined = staticmethod(lambda: False)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(Session)


def test_appended_runs_stay_apart(spark, scratch):
    for n in range(2):
        rows = append_run(spark.createDataFrame([(n, DAY)], "n long, day date"), f"{scratch}/runs", ["day"])
        assert [tuple(r) for r in rows.collect()] == [(n, DAY)]
    assert spark.read.parquet(f"{scratch}/runs").count() == 2


def test_landed_body_with_nested_hours_gives_a_fact_row_for_each(spark, scratch):
    nested = {"point_id": "p1", "label": "Made up", "hourly_data": [
        {"time": "2026-01-02T00:00", "temperature_2m": 1.5, "wind_speed_80m": 4.0}, {"timestamp": "2026-01-02T01:00"}]}
    now = dt.datetime(2026, 1, 2)
    spark.createDataFrame([(n, source, DAY, now, "", json.dumps(nested)) for n, source in enumerate(("weather", "wind"))],
                          PAYLOADS).write.parquet(f"{scratch}/feed_payloads.parquet")
    weather = lakehouse.fact_weather_observation_job(spark, scratch).orderBy("observation_timestamp").collect()
    assert [(r.station_point_id, r.observation_timestamp.hour, r.temperature_2m_c) for r in weather] == [
        ("p1", 0, 1.5), ("p1", 1, None)]
    assert [r.wind_speed_80m_ms for r in lakehouse.fact_wind_measurement_query(spark, scratch).collect()] == [4.0, None]


@pytest.mark.parametrize("job", [feeds.flight_states_ingest_job, feeds.bird_observations_job, feeds.bird_feeds_ingest_job,
                                 feeds.private_jet_ingest_job])
def test_second_run_returns_its_own_rows_only(spark, sf0001, scratch, job):
    first, second = (job(spark, sf0001, scratch).drop("run_at").collect() for _ in range(2))
    assert sorted(map(str, first)) == sorted(map(str, second))
