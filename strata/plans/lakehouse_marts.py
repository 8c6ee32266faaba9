"""Lakehouse facts at their grain with dimension keys, and the marts on top.

Feeds overlap and are loaded again, so a fact row can arrive many times.  Each
fact here keeps the row of the latest load per grain, gets the keys of its
dimensions (null where a dimension lacks the member) and is written
partitioned by date; summaries read the written fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from strata.operators.hierarchy import flatten_hierarchy
from strata.operators.matching import nearest_candidate, small_side
from strata.operators.versioning import latest_per_key
from strata.plans import feeds as FD, lakehouse as L
from strata.settings import DEFAULT_AS_OF
from strata.sources.sinks import publish
from strata.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
LOAD_COLUMNS = ("ingest_date", "fetched_at", "payload_id", "position")
WIND_ROLLUP = {name: "max" if name == "wind_gusts_10m_ms" else "avg" for _, name in L.WIND_MEASURES}
WEATHER_IN_FLIGHT = ["temperature_2m_c", "precipitation_mm", "visibility_m", "wind_speed_10m_ms", "wind_gusts_10m_ms",
                     "wind_direction_10m_deg", "weather_code"]
FLIGHT_MEANS = ["altitude_m", "velocity_ms", "vertical_rate_ms", "heading_deg", "latitude", "longitude"]


def stripped(text: str) -> Column:
    return F.btrim(F.col(text), F.lit(WHITE_SPACE))


def not_blank(text: str) -> Column:
    """The text, or null if it has nothing but white space."""
    return F.when(stripped(text) != "", F.col(text))


def latest_load(fact: DataFrame, grain: list[str]) -> DataFrame:
    """One row per ``grain``: that of the latest load, and its last position there."""
    return latest_per_key(fact, grain, [F.col(c).desc() for c in LOAD_COLUMNS]).drop(*LOAD_COLUMNS)


# ---------------------------------------------------------------- wind

def wind_with_keys(payloads: DataFrame) -> DataFrame:
    """One wind measurement per point and hour with station and date keys.
    Not every wind point is a weather station."""
    fact = latest_load(L.fact_wind_measurement(FD.wind_grid(payloads, ("fetched_at",)), LOAD_COLUMNS),
                       ["point_id", "measurement_timestamp"])
    stations = small_side(L.dim_weather_station(payloads).select("point_id", "station_sk"))
    return L.with_date_key(fact.join(stations, "point_id", "left"), "measurement_date_key", payloads)


def wind_daily_rollup(fact: DataFrame) -> DataFrame:
    """Wind per point and day: strongest gust, plain means of all else."""
    keys = ["point_id", "measurement_date_key", "station_sk", "date_key"]
    return L.rollup_measures(fact, keys, WIND_ROLLUP).select(*keys, "hour_count", *WIND_ROLLUP)


# ---------------------------------------------------------------- flights

def flight_positions(payloads: DataFrame) -> DataFrame:
    """The flight fact at one position per aircraft and time, from the latest load.
    States without an aircraft address are left out."""
    states = FD.flight_states(payloads, extra_cols=("fetched_at", "position")).where(F.col("icao24").isNotNull())
    return latest_load(L.fact_flight_movement(states, LOAD_COLUMNS), ["icao24", "snapshot_timestamp"]).drop(
        "nearest_airport_icao").withColumn("place", F.struct("latitude", "longitude"))


def flight_weather_conditions(payloads: DataFrame) -> DataFrame:
    """Every flight position with the weather of its hour at the nearest station.

    Positions have UTC times, stations London's wall clock.  No other hour or
    station stands in where the weather is missing."""
    fact = flight_positions(payloads)
    stations = L.dim_weather_station(payloads).select("point_id", "latitude", "longitude")
    nearest = nearest_candidate(fact.select("place", "latitude", "longitude").distinct(), "place", "latitude", "longitude",
                                stations, "point_id", "latitude", "longitude")
    local = F.convert_timezone(F.lit("UTC"), F.lit("Europe/London"), F.col("snapshot_timestamp"))
    placed = fact.join(nearest.select("place", F.col("nearest_key").alias("station_point_id"), "distance_km"), "place", "left")
    hourly = placed.withColumn("observation_timestamp", F.date_trunc("hour", local).cast("timestamp_ntz"))
    return hourly.join(L.weather_fact_dedup(payloads), ["station_point_id", "observation_timestamp"], "left").select(
        "icao24", "snapshot_timestamp", "latitude", "longitude", "altitude_m", "on_ground", "station_point_id", "distance_km",
        "observation_timestamp", *WEATHER_IN_FLIGHT)


def flights_with_keys(payloads: DataFrame, lines: DataFrame) -> DataFrame:
    """One position per aircraft and time with its nearest airport and date key."""
    fact = flight_positions(payloads)
    airports = L.dim_airport(lines).select("airport_sk", "icao_code", "latitude_deg", "longitude_deg")
    nearest = nearest_candidate(fact.select("place", "latitude", "longitude").distinct(), "place", "latitude",
                                "longitude", airports, "icao_code", "latitude_deg", "longitude_deg")
    keys = small_side(airports.select(F.col("icao_code").alias("nearest_airport_icao"), "airport_sk"))
    placed = fact.join(nearest.select("place", F.col("nearest_key").alias("nearest_airport_icao")), "place", "left")
    return L.with_date_key(placed.drop("place").join(keys, "nearest_airport_icao", "left"), "snapshot_date_key",
                           payloads)


def flight_traffic_by_airport(fact: DataFrame) -> DataFrame:
    """Positions, aircraft and mean flight measures per nearest airport and day."""
    return fact.groupBy("nearest_airport_icao", "snapshot_date_key", "airport_sk").agg(
        F.count(F.lit(1)).alias("position_count"), F.countDistinct("icao24").alias("aircraft_count"),
        F.count_if("on_ground").alias("on_ground_count"), *[F.avg(c).alias(c) for c in FLIGHT_MEANS])


# ---------------------------------------------------------------- company filings

def company_filing_with_keys(payloads: DataFrame, lines: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One filing per company and date, from the last register line that has it,
    with company, date and location keys.  Postcodes meet in any case."""
    position = ["file_name", "line_no"]
    filings = L.fact_company_filing(FD.nw_companies(lines, as_of, keep_position=True), position)
    fact = latest_per_key(filings, ["company_number", "filing_date_key"], [F.col(c).desc() for c in position])
    companies = L.dim_company_history(lines, as_of).where("is_current").select("company_number", "company_sk")
    locations = L.dim_location(payloads, as_of).groupBy(F.upper(stripped("postcode")).alias("_postcode")).agg(
        F.min("location_sk").alias("location_sk"))
    keyed = (fact.join(companies, "company_number", "left")
             .withColumn("_postcode", F.upper(stripped("registered_postcode"))).join(locations, "_postcode", "left"))
    return L.with_date_key(keyed, "filing_date_key", payloads).select(
        "company_number", "filing_date_key", "company_sk", "date_key", "location_sk", "company_name",
        "registered_postcode", "company_status", "sic_primary", "filing_type", "filing_count")


# ---------------------------------------------------------------- birds

def _day(text: str) -> Column:
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def distinct_sightings(payloads: DataFrame) -> DataFrame:
    """Each sighting once per species (name), place and time, as requests overlap."""
    sightings = FD.bird_sightings(payloads).withColumn("name", F.lower(stripped("scientific_name")))
    return sightings.where(F.col("name") != "").groupBy(
        "name", "species_code", "location_name", "latitude", "longitude", "observation_date").agg(
        F.min("common_name").alias("common_name"), F.collect_set("county").alias("counties"))


def counted_observations(payloads: DataFrame) -> DataFrame:
    """Each observation of a named species once, from its latest load."""
    observations = latest_per_key(FD.bird_observations(payloads), ["inat_id"],
                                  [F.col("ingest_date").desc(), F.col("payload_id").desc()])
    return observations.withColumn("name", F.lower(stripped("species_scientific"))).where(F.col("name") != "")


def species_unified(payloads: DataFrame) -> DataFrame:
    """One row per scientific name (any case) in the sightings or the photographed observations."""
    # Counties come from the fixed list of regions, so these sets stay small.
    seen = distinct_sightings(payloads).groupBy("name").agg(
        F.min("species_code").alias("species_code"), F.min("common_name").alias("common_name"),
        F.count(F.lit(1)).alias("total_sightings"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("counties")))).alias("counties"),
        F.max(_day("observation_date")).alias("last_sighting"))
    pictured = counted_observations(payloads).groupBy("name").agg(
        F.min("species_common").alias("species_common"), F.sum("photos_count").alias("photos"),
        F.sum("cc_photos_count").alias("cc_photos"), F.max(_day("observed_on")).alias("last_picture"))
    none = F.lit(0).cast("bigint")
    return seen.join(pictured, "name", "full").select(
        F.col("name").alias("scientific_name"), "species_code",
        F.when(F.col("total_sightings").isNull(), F.col("species_common")).otherwise(F.col("common_name"))
        .alias("common_name"),
        F.coalesce("total_sightings", none).alias("total_sightings"), F.coalesce("photos", none).alias("total_photos"),
        F.coalesce("cc_photos", none).alias("cc_photos_available"),
        F.coalesce(F.array_join("counties", ", "), F.lit("")).alias("counties_observed"),
        F.greatest("last_sighting", "last_picture").alias("last_observed"))


# ---------------------------------------------------------------- hierarchies

def airport_habitat_hierarchy(payloads: DataFrame, lines: DataFrame) -> DataFrame:
    """Nodes of two trees: country, region, airport, runway; and biome, landscape,
    category, site.  Blank levels are skipped."""
    runways = latest_per_key(FD.runways(lines).where(not_blank("id").isNotNull()), ["id"], [F.col("line_no").desc()])
    ends = F.concat(F.coalesce("le_ident", F.lit("")), F.lit("/"), F.coalesce("he_ident", F.lit("")))
    airports = L.dim_airport(lines).join(runways.select(F.col("airport_ident").alias("icao_code"),
                                                        F.col("id").alias("runway"), ends.alias("ends")),
                                         "icao_code", "left")

    def nodes(rows: DataFrame, tree: str, levels: list[str], labels: dict[str, str]) -> DataFrame:
        known = rows.select(*[not_blank(c).alias(c) for c in levels], *labels.values())
        return flatten_hierarchy(known, levels, labels=labels, tree=tree).withColumn("tree", F.lit(tree))

    both = nodes(airports, "airport", ["iso_country", "iso_region", "icao_code", "runway"],
                 {"icao_code": "airport_name", "runway": "ends"}).unionByName(
        nodes(L.curated_sites(payloads), "habitat", ["biome", "landscape_type", "habitat_category", "habitat_id"],
              {"habitat_id": "name"}))
    return both.select("node_id", "tree", "level", "name", "parent_id", "path")


# ---------------------------------------------------------------- jobs over landed tables

def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "feed_payloads"), read_table(spark, folder, "csv_lines")


def wind_daily_rollup_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the keyed wind fact by date, and summarise it per point and day."""
    payloads, _ = _inputs(spark, folder)
    return wind_daily_rollup(publish(wind_with_keys(payloads), "wind_with_keys", out, ["measurement_date_key"]))


def bird_intelligence(payloads: DataFrame, report_date=DEFAULT_AS_OF) -> DataFrame:
    """Per species its sightings, openly licensed photos, hotspots and seasonality.

    A hotspot has at least as many sightings as the species' mean place; the
    seasonality is 1 for an even year and 12 for a single month."""
    species = species_unified(payloads).select("scientific_name", "species_code", "common_name", "total_sightings")
    sightings = distinct_sightings(payloads)
    places = sightings.where("location_name IS NOT NULL").groupBy("name", "location_name").agg(F.count(F.lit(1)).alias("n"))
    mean = F.avg("n").over(Window.partitionBy("name"))
    hotspots = places.withColumn("mean", mean).where("n >= mean").groupBy("name").agg(
        F.array_join(F.array_sort(F.collect_list("location_name")), ", ").alias("hotspot_locations"))
    months = sightings.groupBy("name", F.month(_day("observation_date")).alias("month")).agg(F.count(F.lit(1)).alias("n"))
    seasons = months.where("month IS NOT NULL").groupBy("name").agg((12 * F.max("n") / F.sum("n")).alias("seasonality_index"))
    observed = counted_observations(payloads).select("name", F.explode("cc_photos.url").alias("url"))
    pictured = FD.bird_photos(payloads).select(F.lower("species_name").alias("common"), F.col("url_original").alias("url")).join(
        species.select(F.col("scientific_name").alias("name"), F.lower("common_name").alias("common")), "common")
    photos = observed.unionByName(pictured.select("name", "url")).groupBy("name").agg(
        F.array_join(F.array_sort(F.collect_set("url")), ", ").alias("cc_photo_urls"))
    joined = species.withColumnRenamed("scientific_name", "name")
    for part in (photos, hotspots, seasons):
        joined = joined.join(part, "name", "left")
    return joined.select(
        F.col("name").alias("scientific_name"), "species_code", "common_name", "total_sightings",
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("cc_photo_urls", "hotspot_locations")], "seasonality_index",
        F.lit(None).cast("string").alias("conservation_status"), F.lit(report_date).cast("date").alias("report_date"))


def bird_intelligence_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return publish(bird_intelligence(read_table(spark, folder, "feed_payloads")), "bird_intelligence", out)


def flight_weather_conditions_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the flight positions with their weather partitioned by date, and return them."""
    rows = flight_weather_conditions(read_table(spark, folder, "feed_payloads"))
    dated = rows.withColumn("flight_date", F.to_date("snapshot_timestamp"))
    return publish(dated, "flight_weather_conditions", out, partition_by=["flight_date"]).select(*rows.columns)


def flight_traffic_by_airport_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the keyed flight fact by date, and summarise it per airport and day."""
    fact = publish(flights_with_keys(*_inputs(spark, folder)), "flights_with_keys", out, ["snapshot_date_key"])
    return flight_traffic_by_airport(fact).select(
        "nearest_airport_icao", "snapshot_date_key", "airport_sk", "position_count", "aircraft_count",
        "on_ground_count", *FLIGHT_MEANS)


def company_filing_with_keys_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the keyed filing fact by filing date."""
    return publish(company_filing_with_keys(*_inputs(spark, folder)), "company_filing_with_keys", out,
                   ["filing_date_key"])


def species_unified_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Overwrite the unified species table."""
    return publish(species_unified(_inputs(spark, folder)[0]), "species_unified", out)


def airport_habitat_hierarchy_query(spark: SparkSession, folder: str) -> DataFrame:
    return airport_habitat_hierarchy(*_inputs(spark, folder))


# ---------------------------------------------------------------- reference SQL
# The same results in DuckDB's dialect over the landed tables; the tests compare both.

_CALENDAR_YEARS = "(SELECT min(year(ingest_date)) FROM feed_payloads) AND (SELECT max(year(ingest_date)) FROM feed_payloads)"

WIND_DAILY_ROLLUP_SQL = f"""
WITH g AS (SELECT w.*, p.fetched_at, TRY_CAST(timestamp AS TIMESTAMP) AS measured,
                  TRY_CAST(replace(substr(timestamp, 1, 10), '-', '') AS INTEGER) AS day
           FROM ({L.WIND_GRID_SQL}) w JOIN feed_payloads p USING (payload_id)),
f AS (SELECT * FROM g WHERE day IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY point_id, measured ORDER BY ingest_date DESC, fetched_at DESC, payload_id DESC, position DESC) = 1)
SELECT f.point_id, day AS measurement_date_key, any_value(s.station_sk) AS station_sk,
       CASE WHEN day // 10000 BETWEEN {_CALENDAR_YEARS} THEN day END AS date_key, count(*) AS hour_count,
       avg(wind_speed_10m) AS wind_speed_10m_ms, avg(wind_speed_80m) AS wind_speed_80m_ms,
       avg(wind_speed_120m) AS wind_speed_120m_ms, avg(wind_direction_10m) AS wind_direction_10m_deg,
       avg(wind_direction_80m) AS wind_direction_80m_deg, avg(wind_direction_120m) AS wind_direction_120m_deg,
       max(wind_gusts_10m) AS wind_gusts_10m_ms, avg(wind_power_density_80m) AS wind_power_density_80m_wm2
FROM f LEFT JOIN ({L.DIM_WEATHER_STATION_SQL}) s ON s.point_id = f.point_id GROUP BY f.point_id, day
"""

COMPANY_FILING_WITH_KEYS_SQL = f"""
WITH f AS (SELECT *, CAST(strftime(incorporation_date, '%Y%m%d') AS INTEGER) AS day
           FROM ({FD.NW_COMPANY_LINES_SQL})
           QUALIFY row_number() OVER (PARTITION BY company_number, day ORDER BY file_name DESC, line_no DESC) = 1)
SELECT f.company_number, day AS filing_date_key, c.company_sk,
       CASE WHEN day // 10000 BETWEEN {_CALENDAR_YEARS} THEN day END AS date_key,
       (SELECT min(location_sk) FROM ({L.DIM_LOCATION_SQL}) l WHERE upper(trim(l.postcode)) = upper(trim(f.postcode)))
         AS location_sk,
       f.company_name, f.postcode AS registered_postcode, f.company_status, f.sic_primary,
       'REGISTRATION' AS filing_type, 1 AS filing_count
FROM f LEFT JOIN ({L.DIM_COMPANY_HISTORY_SQL}) c ON c.company_number = f.company_number AND c.is_current
"""
