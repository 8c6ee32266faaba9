import datetime as dt
import json
import os

import pytest

from strata.plans import audit, lakehouse, lakehouse_marts as marts, source_loads
from strata.plans.audit import GENESIS_HASH
from strata.sources.tables import read_table
from tests.oracle import assert_same, duck
from tests.test_hash_chain import _walk

CASES = [(marts.wind_daily_rollup_job, marts.WIND_DAILY_ROLLUP_SQL),
         (marts.company_filing_with_keys_job, marts.COMPANY_FILING_WITH_KEYS_SQL)]
PAYLOAD = "payload_id long, source string, ingest_date date, fetched_at timestamp_ntz, request string, body string"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_dir, tables, query, sql):
    folder = os.path.join(data_dir, tables)
    assert_same(query(spark, folder), folder, sql)


def payload(number, source, body, day=1, request=""):
    at = dt.datetime(2026, 1, day)
    return number, source, at.date(), at, request, json.dumps(body)


def test_calendar_covers_the_years_of_the_feeds(spark):
    feeds = spark.createDataFrame([payload(1, "wind", {})], PAYLOAD)
    days = {r.date_key: r for r in lakehouse.dim_date(feeds).collect()}
    assert len(days) == 365 and days[20260331].fiscal_year == "FY2025-26" and days[20260401].fiscal_year == "FY2026-27"
    assert days[20260101].is_bank_holiday and days[20261231].week_of_year == 53
    assert lakehouse.dim_date(feeds.limit(0)).count() == 0


def test_loading_flights_again_changes_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    feeds, lines = read_table(spark, folder, "feed_payloads"), read_table(spark, folder, "csv_lines")
    states = feeds.where("source = 'flight_states'")
    again = feeds.unionByName(states.selectExpr("payload_id + 1000000 AS payload_id", "source", "ingest_date",
                                                "fetched_at", "request", "body"))
    once, twice = [sorted(marts.flight_traffic_by_airport(marts.flights_with_keys(f, lines)).select(
        "nearest_airport_icao", "snapshot_date_key", "position_count", "aircraft_count", "on_ground_count").collect())
        for f in (feeds, again)]
    _, expected = duck(folder, f"SELECT count(*) FROM (SELECT DISTINCT icao24, snapshot_timestamp FROM "
                               f"({lakehouse.FACT_FLIGHT_MOVEMENT_SQL}) WHERE icao24 IS NOT NULL)")
    assert once == twice and sum(r.position_count for r in once) == expected[0][0]


def test_species_of_both_feeds(spark):
    """Made-up birds: one in both feeds, one only photographed; a response that came twice."""
    seen = [{"speciesCode": "b1", "comName": "Grey Bird", "sciName": " Avis grisea", "locName": "Pond",
             "obsDt": "2026-01-02 10:00", "lat": 53.0, "lng": -2.0}]
    pictures = {"results": [
        {"id": 1, "observed_on": "2026-02-03", "taxon": {"name": "avis Grisea", "preferred_common_name": "Greyling"},
         "photos": [{"url": "square.jpg", "license_code": "cc-by"}, {"url": "square.jpg", "license_code": None}]},
        {"id": 2, "observed_on": "soon", "taxon": {"name": "Avis rubra", "preferred_common_name": "Red Bird"}},
        {"id": 3, "taxon": {"name": " "}}]}
    rows = [payload(1, "sightings", seen), payload(2, "sightings", seen, 2), payload(3, "observations", pictures),
            payload(4, "observations", pictures, 2)]
    got = {tuple(r) for r in marts.species_unified(spark.createDataFrame(rows, PAYLOAD)).collect()}
    assert got == {("avis grisea", "b1", "Grey Bird", 1, 2, 1, "", dt.date(2026, 2, 3)),
                   ("avis rubra", None, "Red Bird", 0, 0, 0, "", None)}


def test_hierarchy_links_every_node_to_its_parent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    nodes = {r.node_id: r for r in marts.airport_habitat_hierarchy_query(spark, folder).collect()}
    for node in nodes.values():
        parent = nodes.get(node.parent_id)
        assert (parent.path if parent else "") == node.path.rpartition("|")[0]
        assert parent is None or (parent.tree == node.tree and parent.level < node.level)
    airports = {r.icao_code: r.airport_name for r in lakehouse.dim_airport_query(spark, folder).collect()}
    assert {n.path.split("|")[-1]: n.name for n in nodes.values() if (n.tree, n.level) == ("airport", 3)} == airports


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_uploaded_chains_match_walk(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    uploads = read_table(spark, folder, "ledger_uploads").toPandas().sort_values(["uploaded_at", "upload_id"])
    texts = uploads.groupby(["ledger", "key"])["json"].nunique()
    rewritten = (texts > 1).groupby("ledger").sum()
    expected = {k: (*v, rewritten[k]) for k, v in _walk(uploads.drop_duplicates(["ledger", "key"], keep="last")).items()}
    assert {r[0]: tuple(r[1:]) for r in audit.uploaded_chains_query(spark, folder).collect()} == expected
    assert GENESIS_HASH == "0" * 64


def test_each_entry_gets_its_own_table(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    entries = [("marketing", "Velmora Man", "meta_ads"), ("native_commerce", "Velmora Man", "orders"),
               ("cloud_commerce", "Velmora Man", "orders"), ("native_commerce", "Velmora Man", "order_items")]
    got = {(r.source, r.dataset): r for r in source_loads.load_sources(spark, folder, entries, scratch).collect()}
    _, counts = duck(folder, """
        SELECT (SELECT count(*) FROM marketing_feed WHERE brand = 'Velmora Man' AND feed = 'meta'),
               (SELECT count(*) FROM order_history WHERE brand = 'Velmora Man')""")
    assert [r.rows_loaded for r in got.values()] and len(got) == 4
    assert (got["marketing", "meta_ads"].rows_loaded, got["native_commerce", "orders"].rows_loaded) == counts[0]
    assert {got["cloud_commerce", "orders"].status, got["native_commerce", "order_items"].status} == {"EMPTY"}
    target = "rdl_native_commerce.velmora_man_orders_history"
    written = spark.read.parquet(f"{scratch}/order_history/target_table={target}")
    assert written.columns == read_table(spark, folder, "order_history").columns and written.count() == counts[0][1]


def test_flights_meet_the_weather_of_their_hour(spark):
    """A made-up aircraft near station "a" at 12:40 UTC in July, when London's clocks show 13:40, and later without weather."""
    def station(point, lat):
        hours = {"time": ["2026-07-01T12:00", "2026-07-01T13:00"], "temperature_2m": [20.0, 21.0]}
        return {"point_id": point, "label": point, "latitude": lat, "longitude": -2.5, "hourly": hours}

    def states(at):
        state = ["4ca1", "X1 ", "UK", at, at, -2.5, 53.4, 900.0, False, 100.0, 90.0, 0.0, None, 950.0, None, False, 0]
        return {"time": at, "states": [state]}

    noon = int(dt.datetime(2026, 7, 1, 12, 40, tzinfo=dt.timezone.utc).timestamp())
    rows = [payload(1, "weather", station("a", 53.5)), payload(2, "weather", station("b", 54.5)),
            payload(3, "flight_states", states(noon)), payload(4, "flight_states", states(noon + 3600)),
            payload(5, "flight_states", states(noon), day=2)]
    for feeds, stations in ((rows, ["a", "a"]), (rows[2:], [None, None])):
        found = marts.flight_weather_conditions(spark.createDataFrame(feeds, PAYLOAD)).orderBy("snapshot_timestamp").collect()
        assert [row.station_point_id for row in found] == stations
        assert [row.observation_timestamp.hour for row in found] == [13, 14]
        assert [row.temperature_2m_c for row in found] == ([21.0, None] if stations[0] else [None, None])
        assert [row.distance_km is None for row in found] == [name is None for name in stations]


def test_bird_product_of_a_small_feed(spark):
    """Made-up sightings: two places in two months, one seen again by another request, and photos of both feeds."""
    def seen(place, day):
        return {"speciesCode": "rob", "comName": "Robin", "sciName": "Erithacus rubecula", "locName": place, "obsDt": day,
                "lat": 53.0, "lng": -2.0}

    sightings = [seen("Wood", "2026-01-05 08:00"), seen("Wood", "2026-01-06 08:00"), seen("Wood", "2026-02-06 08:00"),
                 seen("Park", "2026-01-07 08:00"), seen(None, "soon")]
    image = {"url": "https://x.example/b.jpg", "thumburl": "t", "width": 1, "height": 1, "mime": "image/jpeg",
             "extmetadata": {"LicenseShortName": {"value": "CC BY-SA 4.0"}}}
    photos = {"query": {"pages": {"1": {"title": "File:Robin.jpg", "imageinfo": [image]}}}}
    rows = [payload(1, "sightings", sightings, request="obs/GB-ENG-CHE/recent"),
            payload(2, "sightings", sightings[:2], request="obs/GB-ENG-CHE/recent"), payload(3, "photos", photos, request="Robin")]
    (bird,) = marts.bird_intelligence(spark.createDataFrame(rows, PAYLOAD)).collect()
    assert (bird.scientific_name, bird.total_sightings, bird.hotspot_locations) == ("erithacus rubecula", 5, "Wood")
    assert bird.seasonality_index == 12 * 3 / 4 and bird.conservation_status is None


def test_bird_product_has_every_species(spark, data_dir):
    feeds = read_table(spark, os.path.join(data_dir, "sf0.01"), "feed_payloads")
    birds = marts.bird_intelligence(feeds).collect()
    unified = {row.scientific_name: row for row in marts.species_unified(feeds).collect()}
    assert len(birds) == len(unified) and any(bird.cc_photo_urls for bird in birds)
    assert all(bird.total_sightings == unified[bird.scientific_name].total_sightings for bird in birds)
    assert all(1 <= bird.seasonality_index <= 12 for bird in birds if bird.seasonality_index is not None)
