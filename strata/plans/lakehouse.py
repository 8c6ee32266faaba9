"""Open-data lakehouse: dimensions, facts and bridges built from the raw feeds.

Dimensions take the first (or last) record per business key under an
explicit order and number keys densely; facts keep every raw record (repeats
included) and are conformed to their grain separately; bridges match
entities by nearest location, exact name or name containment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from strata.functions.dates import date_literal, epoch_to_timestamp_ntz, parse_local_timestamp
from strata.functions.keys import date_key, surrogate_key
from strata.operators.hierarchy import flatten_hierarchy
from strata.operators.matching import containment_matches, nearest_candidate, small_side
from strata.operators.versioning import dense_key, latest_per_key
from strata.plans import feeds as FD
from strata.settings import DEFAULT_AS_OF
from strata.sources.sinks import overwrite_unless_empty, publish, read_back, run_location
from strata.sources.tables import path_exists, read_table

OPEN_END_DATE = "9999-12-31"

# Weather measures: raw variable -> fact column.
WEATHER_MEASURES = [
    ("temperature_2m", "temperature_2m_c"), ("apparent_temperature", "apparent_temperature_c"),
    ("relative_humidity_2m", "relative_humidity_pct"), ("precipitation", "precipitation_mm"),
    ("rain", "rain_mm"), ("snowfall", "snowfall_cm"), ("cloud_cover", "cloud_cover_pct"),
    ("visibility", "visibility_m"), ("wind_speed_10m", "wind_speed_10m_ms"),
    ("wind_direction_10m", "wind_direction_10m_deg"), ("wind_gusts_10m", "wind_gusts_10m_ms"),
    ("surface_pressure", "surface_pressure_hpa"), ("uv_index", "uv_index"), ("weather_code", "weather_code"),
]
WIND_MEASURES = [
    ("wind_speed_10m", "wind_speed_10m_ms"), ("wind_speed_80m", "wind_speed_80m_ms"),
    ("wind_speed_120m", "wind_speed_120m_ms"), ("wind_direction_10m", "wind_direction_10m_deg"),
    ("wind_direction_80m", "wind_direction_80m_deg"), ("wind_direction_120m", "wind_direction_120m_deg"),
    ("wind_gusts_10m", "wind_gusts_10m_ms"), ("wind_power_density_80m", "wind_power_density_80m_wm2"),
]

# Declared daily aggregate of each weather measure.
WEATHER_ROLLUP = {
    "temperature_2m_c": "avg", "apparent_temperature_c": "avg", "relative_humidity_pct": "avg",
    "precipitation_mm": "sum", "rain_mm": "sum", "snowfall_cm": "sum", "cloud_cover_pct": "avg",
    "visibility_m": "avg", "wind_speed_10m_ms": "avg", "wind_direction_10m_deg": "avg",
    "wind_gusts_10m_ms": "max", "surface_pressure_hpa": "avg", "uv_index": "max", "weather_code": "mode",
}

# Station type from the lower-cased label: first matching rule wins, else urban.
STATION_TYPE_RULES = [(("airport", "aerodrome"), "aviation"), (("coastal", "bay"), "coastal"),
                      (("hill", "orme"), "elevated")]

# Bank holidays of the calendar dimension (2026).
BANK_HOLIDAYS = ["2026-01-01", "2026-04-03", "2026-04-06", "2026-05-04", "2026-05-25", "2026-08-31", "2026-12-25",
                 "2026-12-28"]


# ---------------------------------------------------------------- calendar

def dim_date(payloads: DataFrame) -> DataFrame:
    """Every day of the years in which feeds landed, with ISO weekday and week,
    names, quarter, weekend, bank holiday, meteorological season and April fiscal year."""
    span = payloads.agg(F.make_date(F.year(F.min("ingest_date")), F.lit(1), F.lit(1)).alias("start"),
                        F.make_date(F.year(F.max("ingest_date")), F.lit(12), F.lit(31)).alias("end"))
    days = span.select(F.explode(F.sequence("start", "end")).alias("full_date"))
    d = F.col("full_date")
    month = F.month(d)
    iso_dow = ((F.dayofweek(d) + 5) % 7 + 1).cast("int")
    fy_start = F.when(month >= 4, F.year(d)).otherwise(F.year(d) - 1)
    season = (F.when(month.isin(12, 1, 2), "Winter").when(month.isin(3, 4, 5), "Spring")
               .when(month.isin(6, 7, 8), "Summer").otherwise("Autumn"))
    return days.select(
        date_key(d).alias("date_key"), d, F.date_format(d, "EEEE").alias("day_of_week"),
        iso_dow.alias("day_of_week_num"), F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"), F.weekofyear(d).alias("week_of_year"), month.alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"), F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d)).alias("quarter_name"), F.year(d).alias("year"),
        (iso_dow >= 6).alias("is_weekend"), d.cast("string").isin(*BANK_HOLIDAYS).alias("is_bank_holiday"),
        season.alias("season"),
        F.format_string("FY%d-%02d", fy_start, (fy_start + 1) % 100).alias("fiscal_year"))


# ---------------------------------------------------------------- dimensions

def station_type(label: Column) -> Column:
    low = F.lower(label)
    expr = None
    for words, kind in STATION_TYPE_RULES:
        cond = F.coalesce(low.contains(words[0]) | low.contains(words[1]), F.lit(False))
        expr = F.when(cond, kind) if expr is None else expr.when(cond, kind)
    return expr.otherwise("urban")


def dim_weather_station(payloads: DataFrame) -> DataFrame:
    """One row per point from its earliest record (ingest date, payload, position)."""
    records = FD.weather_grid(payloads)
    first = latest_per_key(records, ["point_id"], [F.col("ingest_date").asc(), F.col("payload_id").asc(),
                                                   F.col("position").asc()])
    rows = first.select("point_id", "label", "latitude", "longitude", F.col("elevation").alias("elevation_m"),
                        station_type(F.col("label")).alias("station_type"),
                        F.lit(None).cast("string").alias("nearest_postcode"))
    keyed = dense_key(rows, ["point_id"], "station_sk")
    return keyed.select("station_sk", "point_id", "label", "latitude", "longitude", "elevation_m", "station_type",
                        "nearest_postcode")


def dim_airport(lines: DataFrame) -> DataFrame:
    """GB airports (last line per ident) with runway count, longest runway and its surface."""
    apts = FD.airports(lines, keep_line=True)
    last = latest_per_key(apts, ["ident"], [F.col("line_no").desc()])
    rw = FD.runways(lines)
    rw = latest_per_key(rw, ["id"], [F.col("line_no").asc()])
    length = F.trim(F.col("length_ft")).try_cast("int")
    rid = F.col("id").try_cast("bigint")
    per_airport = rw.groupBy(F.col("airport_ident").alias("ident")).agg(
        F.count(F.lit(1)).cast("int").alias("num_runways"),
        F.max(F.struct(F.coalesce(length, F.lit(-1)).alias("len"), (-F.coalesce(rid, F.lit(0))).alias("neg_id"),
                       F.col("surface").alias("surface"))).alias("_longest"))
    j = last.join(per_airport, "ident", "left")
    longest = F.when(F.col("_longest.len") > 0, F.col("_longest.len"))
    elevation = F.when(F.coalesce(F.trim("elevation_ft"), F.lit("")) == "", F.lit(0)).otherwise(
        F.trim(F.col("elevation_ft")).try_cast("int"))
    rows = j.select(
        F.col("ident").alias("icao_code"), "iata_code", F.col("name").alias("airport_name"),
        F.col("type").alias("airport_type"), "latitude_deg", "longitude_deg", elevation.alias("elevation_ft"),
        "municipality", (F.coalesce(F.col("scheduled_service"), F.lit("")) == "yes").alias("scheduled_service"),
        "iso_country", "iso_region", "in_nw_england", "is_key_nw",
        F.coalesce("num_runways", F.lit(0)).cast("int").alias("num_runways"),
        longest.cast("int").alias("longest_runway_ft"),
        F.coalesce(F.when(longest.isNotNull(), F.col("_longest.surface")), F.lit("")).alias("runway_surface"),
        F.lit(None).cast("string").alias("nearest_postcode"))
    keyed = dense_key(rows, ["icao_code"], "airport_sk")
    return keyed.select("airport_sk", *[c for c in rows.columns])


LOCATION_COLUMNS = ["location_sk", "postcode", "outcode", "incode", "latitude", "longitude", "eastings", "northings",
                    "country_name", "region_name", "admin_county", "admin_district", "admin_ward", "parish",
                    "parliamentary_constituency", "lsoa", "msoa", "ccg", "nuts", "pfa", "valid_from", "valid_to",
                    "is_current"]


def dim_location(payloads: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per non-blank postcode from its earliest record (ingest date,
    fetch time, payload), with a dense key and validity stamps."""
    recs = FD.postcode_records(payloads, ("fetched_at",)).where(
        (F.col("record_type") == "postcode") & (F.length(F.trim(F.coalesce("postcode", F.lit("")))) > 0))
    first = latest_per_key(recs, ["postcode"], [F.col("ingest_date").asc(), F.col("fetched_at").asc(),
                                                F.col("payload_id").asc()])
    rows = first.select("postcode", "outcode", "incode", "latitude", "longitude", "eastings", "northings",
                        F.col("country").alias("country_name"), F.col("region").alias("region_name"),
                        "admin_county", "admin_district", "admin_ward", "parish", "parliamentary_constituency",
                        "lsoa", "msoa", "ccg", "nuts", "pfa", date_literal(as_of).alias("valid_from"),
                        date_literal(OPEN_END_DATE).alias("valid_to"), F.lit(True).alias("is_current"))
    return dense_key(rows, ["postcode"], "location_sk").select(*LOCATION_COLUMNS)


def dim_species(payloads: DataFrame) -> DataFrame:
    """One row per species code: names from its latest sighting, a photo link
    (lowest URL among photos of the same common name, any case) and a flag."""
    s = FD.bird_sightings(payloads)
    latest = latest_per_key(s, ["species_code"], [F.col("ingest_date").desc(), F.col("payload_id").desc(),
                                                  F.col("common_name").asc()])
    photos = FD.bird_photos(payloads).groupBy(F.lower("species_name").alias("_name")).agg(
        F.min("url_original").alias("photo_url"))
    j = latest.join(photos, F.lower(latest.common_name) == photos._name, "left")
    rows = j.select("species_code", "common_name", "scientific_name",
                    F.col("photo_url").isNotNull().alias("is_signature_species"), "photo_url",
                    *[F.lit(None).cast("string").alias(c) for c in ["family", "order_name", "habitat",
                                                                     "conservation_status"]])
    keyed = dense_key(rows, ["species_code"], "species_sk")
    return keyed.select("species_sk", *rows.columns)


COMPANY_DIM_COLUMNS = ["company_sk", "company_number", "company_name", "company_status", "company_category",
                       "incorporation_date", "postcode", "sic_codes", "sic_primary", "account_category",
                       "has_charges", "is_current", "company_origin", "insolvency_status", "accounts_overdue"]


def dim_company_history(lines: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per distinct company record; is_current marks the record on the
    company's last line (highest file name, then line)."""
    c = FD.nw_companies(lines, as_of, keep_position=True)
    last = c.groupBy("company_number").agg(F.max(F.struct("file_name", "line_no")).alias("_last"))
    flagged = c.join(last, "company_number").withColumn(
        "_is_last", (F.col("file_name") == F.col("_last.file_name")) & (F.col("line_no") == F.col("_last.line_no")))
    record_cols = FD.COMPANY_OUTPUT
    distinct = flagged.groupBy(*record_cols).agg(F.max("_is_last").alias("is_current"))
    sic = F.array_join("sic_codes", ",")
    return distinct.select(
        surrogate_key("company_number", "company_name", sic, "postcode").alias("company_sk"),
        "company_number", "company_name", "company_status", "company_category", "incorporation_date", "postcode",
        sic.alias("sic_codes"), "sic_primary", "account_category", "has_charges", "is_current",
        F.lit(None).cast("string").alias("company_origin"), F.lit(None).cast("string").alias("insolvency_status"),
        F.lit(None).cast("boolean").alias("accounts_overdue"))


def geography_hierarchy(locations: DataFrame) -> DataFrame:
    """Hierarchy nodes of the postcode geography (country down to postcode)."""
    return flatten_hierarchy(locations, ["country_name", "region_name", "admin_county", "admin_district",
                                         "admin_ward", "postcode"])


# ---------------------------------------------------------------- nearest postcode bridges

def nearest_postcodes(queries: DataFrame, key: str, lat: str, lon: str, locations: DataFrame) -> DataFrame:
    """(key, nearest_postcode, distance_km) for every query row (also those
    without coordinates): '' and null distance when nothing qualifies."""
    hits = nearest_candidate(queries, key, lat, lon, locations, "postcode", "latitude", "longitude")
    j = queries.select(key).join(hits, key, "left")
    return j.select(key, F.coalesce("nearest_key", F.lit("")).alias("nearest_postcode"),
                    F.round("distance_km", 2).alias("distance_km"))


def airport_nearest_postcode(lines: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each airport with coordinates bridged to its nearest postcode location."""
    apts = dim_airport(lines).drop("nearest_postcode").where(
        F.col("latitude_deg").isNotNull() & F.col("longitude_deg").isNotNull())
    near = nearest_postcodes(apts, "icao_code", "latitude_deg", "longitude_deg", dim_location(payloads))
    return apts.join(near, "icao_code").select("icao_code", "airport_name", "nearest_postcode", "latitude_deg",
                                               "longitude_deg", "distance_km")


def station_nearest_postcode(payloads: DataFrame) -> DataFrame:
    st = dim_weather_station(payloads).drop("nearest_postcode").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    near = nearest_postcodes(st, "point_id", "latitude", "longitude", dim_location(payloads))
    return st.join(near, "point_id").select("point_id", "label", "nearest_postcode", "distance_km")


def curated_sites(payloads: DataFrame) -> DataFrame:
    """One row per habitat id of the protected sites and landscape features."""
    sites = FD.upsert_site_features(FD.protected_sites(payloads), FD.site_features(payloads))
    return latest_per_key(sites, ["habitat_id"], [F.col("name").asc()])


def dim_habitat(payloads: DataFrame) -> DataFrame:
    """One row per curated site with its levels, dense key and nearest postcode."""
    sites = curated_sites(payloads)
    near = nearest_postcodes(sites, "habitat_id", "lat", "lon", dim_location(payloads))
    j = sites.join(near, "habitat_id", "left")
    rows = j.select("habitat_id", F.col("name").alias("habitat_name"), "biome", "landscape_type",
                    "habitat_category", "designation", "status", "area_hectares", "lat", "lon",
                    F.coalesce("nearest_postcode", F.lit("")).alias("nearest_postcode"), "distance_km")
    keyed = dense_key(rows, ["habitat_id"], "habitat_sk")
    return keyed.select("habitat_sk", "habitat_id", "habitat_name", "biome", "landscape_type", "habitat_category",
                        "designation", "status", "area_hectares", "lat", "lon", "nearest_postcode", "distance_km")


# ---------------------------------------------------------------- name bridges

def species_habitat_map(payloads: DataFrame) -> DataFrame:
    """Species matched exactly (lower case) to the sites whose key-species
    list names them; unmatched species get one general secondary row."""
    s = FD.bird_sightings(payloads)
    first = latest_per_key(s, ["species_code"], [F.col("ingest_date").asc(), F.col("payload_id").asc(),
                                                 F.col("common_name").asc()]).select("species_code", "common_name")
    sites = FD.protected_sites(payloads)
    listed = sites.select("habitat_id", F.col("name").alias("habitat_name"),
                          F.explode(F.split(F.coalesce("key_species", F.lit("")), ",")).alias("_part")).select(
        "habitat_id", "habitat_name", F.lower(F.trim("_part")).alias("_part")).where(F.col("_part") != "")
    matched = first.join(listed, F.lower(first.common_name) == listed._part).select(
        "species_code", "common_name", "habitat_id", "habitat_name", F.lit("primary").alias("affinity"))
    matched = matched.dropDuplicates(["species_code", "habitat_id"])
    unmatched = first.join(matched.select("species_code"), "species_code", "left_anti").select(
        "species_code", "common_name", F.lit("general_nw").alias("habitat_id"),
        F.lit("General NW England").alias("habitat_name"), F.lit("secondary").alias("affinity"))
    return matched.unionByName(unmatched).withColumn("season", F.lit("all_year"))


def owner_company_match(lines: DataFrame, as_of=DEFAULT_AS_OF, threshold: float = 0.6) -> DataFrame:
    """Aircraft owners matched to registered companies: exact upper-cased
    name (confidence 1.0), else containment scored shorter/longer length,
    best above the threshold (ties: lowest name)."""
    owners = (FD.business_jets(lines, as_of).select(F.trim("registered_owner").alias("registered_owner"))
              .where(F.length(F.coalesce("registered_owner", F.lit(""))) > 0).distinct()
              .withColumn("_upper", F.upper("registered_owner")))
    index = (FD.nw_companies(lines, as_of).select(F.upper(F.trim("company_name")).alias("_index"), "company_number")
             .where(F.length(F.coalesce("_index", F.lit(""))) > 0)
             .groupBy("_index").agg(F.max("company_number").alias("company_number")))
    pairs = containment_matches(owners, "_upper", index, "_index", threshold)
    best = pairs.groupBy("_upper").agg(F.min(F.struct((-F.col("score")).alias("neg"), "_index")).alias("_b"))
    j = (owners.join(best, "_upper").join(index, F.col("_b._index") == index._index)
         .select("registered_owner", "company_number", F.col("_b._index").alias("company_name"),
                 F.round(-F.col("_b.neg"), 3).alias("match_confidence")))
    return j.withColumn("match_method", F.when(F.col("match_confidence") == 1.0, "exact").otherwise("fuzzy"))


def postcode_location_map(locations: DataFrame) -> DataFrame:
    return locations.where(F.length(F.trim(F.coalesce("postcode", F.lit("")))) > 0).select(
        "postcode", "location_sk", "outcode", "latitude", "longitude")


def company_postcode_map(lines: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each company's record from its first line (lowest file name, then line)."""
    c = FD.nw_companies(lines, as_of, keep_position=True)
    first = latest_per_key(c, ["company_number"], [F.col("file_name").asc(), F.col("line_no").asc()])
    return first.select("company_number", "company_name", F.col("postcode").alias("registered_postcode"),
                        F.array_join("sic_codes", ",").alias("sic_codes"), "sic_primary", "company_age_years",
                        "company_status")


# ---------------------------------------------------------------- facts

def _hourly_records(records: DataFrame) -> DataFrame:
    """Records as landed; a record nesting its hours in hourly_data[] counts as
    one record per element (fields of the element, station from the parent)."""
    if "hourly_data" not in records.columns:
        return records
    nested = F.coalesce(F.size("hourly_data"), F.lit(0)) > 0
    flat = records.where(~nested).drop("hourly_data")
    inner = records.where(nested).select("*", F.explode("hourly_data").alias("_h"))
    sub = inner.schema["_h"].dataType.fieldNames()
    inner = inner.select(*[F.coalesce(F.col(f"_h.{f}"), F.col(f)).alias(f) if f in sub else F.col(f)
                           for f in flat.columns],
                         *[F.col(f"_h.{f}").alias(f) for f in sub if f not in flat.columns])
    return flat.unionByName(inner, allowMissingColumns=True)


def _time_text(records: DataFrame) -> Column:
    if "timestamp" in records.columns and "time" in records.columns:
        return F.coalesce("timestamp", "time")
    return F.col("timestamp") if "timestamp" in records.columns else F.col("time")


def _date_key_of_text(text: Column) -> Column:
    return F.replace(F.substring(text, 1, 10), F.lit("-"), F.lit("")).try_cast("int")


def fact_weather_observation(records: DataFrame, keep_load_columns: bool = False) -> DataFrame:
    """Hourly observations from weather records (repeats kept); records whose
    time text gives no yyyyMMdd key are dropped."""
    r = _hourly_records(records)
    t = _time_text(r)
    load = ["ingest_date", "fetched_at", "payload_id"] if keep_load_columns else []
    out = r.select(F.col("point_id").alias("station_point_id"), parse_local_timestamp(t).alias("observation_timestamp"),
                   _date_key_of_text(t).alias("observation_date_key"),
                   *[F.col(src).cast("double").alias(dst) for src, dst in WEATHER_MEASURES], *load)
    return out.where(F.col("observation_date_key").isNotNull())


def fact_wind_measurement(records: DataFrame, load_columns: Sequence[str] = ()) -> DataFrame:
    """Hourly wind at three heights (repeats kept), with ``load_columns`` of the records."""
    r = _hourly_records(records)
    t = _time_text(r)
    out = r.select("point_id", parse_local_timestamp(t).alias("measurement_timestamp"),
                   _date_key_of_text(t).alias("measurement_date_key"),
                   *[F.col(src).cast("double").alias(dst) for src, dst in WIND_MEASURES], *load_columns)
    return out.where(F.col("measurement_date_key").isNotNull())


def fact_flight_movement(states: DataFrame, load_columns: Sequence[str] = ()) -> DataFrame:
    """Aircraft positions (repeats kept), with ``load_columns`` of the states."""
    ts = epoch_to_timestamp_ntz(F.col("snapshot_time"))
    return states.select(
        "icao24", ts.alias("snapshot_timestamp"), date_key(ts).alias("snapshot_date_key"),
        F.lit(None).cast("string").alias("nearest_airport_icao"),
        F.coalesce("baro_altitude", "geo_altitude").alias("altitude_m"), F.col("velocity").alias("velocity_ms"),
        F.col("vertical_rate").alias("vertical_rate_ms"), F.col("true_track").alias("heading_deg"),
        F.coalesce("on_ground", F.lit(False)).alias("on_ground"), "latitude", "longitude",
        F.trim("callsign").alias("callsign"), "origin_country", *load_columns)


def fact_company_filing(companies: DataFrame, load_columns: Sequence[str] = ()) -> DataFrame:
    """One registration filing per register row, with ``load_columns`` of the rows."""
    return companies.select(
        "company_number", "company_name", date_key("incorporation_date").alias("filing_date_key"),
        F.col("postcode").alias("registered_postcode"), "company_status", "company_category", "sic_primary",
        "account_category", F.lit(1).alias("filing_count"), F.lit("REGISTRATION").alias("filing_type"),
        F.lit(None).cast("string").alias("filing_category"), *load_columns)


WEATHER_FACT_COLUMNS = ["station_point_id", "observation_timestamp", "observation_date_key"] + \
    [dst for _, dst in WEATHER_MEASURES]


def weather_fact_dedup(payloads: DataFrame) -> DataFrame:
    """The weather fact at its grain: one row per (station, hour), the record
    of the latest load winning (ingest date, fetch time, payload id)."""
    records = FD.weather_grid(payloads, ("fetched_at",))
    fact = fact_weather_observation(records, keep_load_columns=True)
    latest = latest_per_key(fact, ["station_point_id", "observation_timestamp"],
                            [F.col("ingest_date").desc(), F.col("fetched_at").desc(), F.col("payload_id").desc()])
    return latest.select(*WEATHER_FACT_COLUMNS)


def with_date_key(fact: DataFrame, key_col: str, payloads: DataFrame) -> DataFrame:
    """Adds date_key: ``key_col`` where the calendar has that day, else null."""
    # One row per day of a few years: a bounded broadcast.
    dates = F.broadcast(dim_date(payloads).select("date_key"))
    return fact.join(dates, F.col(key_col) == F.col("date_key"), "left")


def weather_with_station_keys(payloads: DataFrame) -> DataFrame:
    """The deduplicated weather fact with station and calendar keys (null when unmatched)."""
    fact = weather_fact_dedup(payloads)
    stations = small_side(dim_weather_station(payloads).select(F.col("point_id").alias("station_point_id"),
                                                               "station_sk"))
    j = with_date_key(fact.join(stations, "station_point_id", "left"), "observation_date_key", payloads)
    return j.select("station_point_id", "station_sk", "observation_timestamp", "date_key",
                    *[dst for _, dst in WEATHER_MEASURES])


def rollup_measures(fact: DataFrame, by: list[str], spec: dict[str, str], count_col: str = "hour_count") -> DataFrame:
    """Aggregate each measure by its declared aggregate (avg, sum, max, min,
    count, or mode = most frequent non-null value, smallest on ties)."""
    fns = {"avg": F.avg, "sum": F.sum, "max": F.max, "min": F.min, "count": F.count,
           "mode": lambda c: F.mode(c, deterministic=True)}
    aggs = [F.count(F.lit(1)).alias(count_col)] + [fns[how](F.col(m)).cast("double").alias(m)
                                                   for m, how in spec.items()]
    return fact.groupBy(*by).agg(*aggs)


def station_daily_rollup(payloads: DataFrame) -> DataFrame:
    fact = weather_fact_dedup(payloads)
    return rollup_measures(fact, ["station_point_id", "observation_date_key"], WEATHER_ROLLUP).select(
        "station_point_id", "observation_date_key", "hour_count", *[dst for _, dst in WEATHER_MEASURES])


def envelope_field_average(envelope: DataFrame, group_field: str = "label",
                           value_field: str = "temperature_2m") -> DataFrame:
    """Mean of one JSON field per value of another, straight from envelope text."""
    g = F.get_json_object("json", f"$.{group_field}")
    v = F.get_json_object("json", f"$.{value_field}").try_cast("double")
    return envelope.groupBy(g.alias(group_field)).agg(F.avg(v).alias("avg_value"))


def latest_station_observations(payloads: DataFrame, k: int = 20) -> DataFrame:
    """The k newest weather observations with their station's nearest postcode."""
    fact = fact_weather_observation(FD.weather_grid(payloads))
    bridge = small_side(station_nearest_postcode(payloads).select(F.col("point_id").alias("station_point_id"),
                                                                  "nearest_postcode", "distance_km"))
    j = fact.join(bridge, "station_point_id").select(
        "observation_timestamp", "station_point_id", "temperature_2m_c", "precipitation_mm", "wind_speed_10m_ms",
        "nearest_postcode", "distance_km")
    order = [F.col("observation_timestamp").desc_nulls_last(), F.col("station_point_id").asc()] + \
        [F.col(c).asc() for c in ["temperature_2m_c", "precipitation_mm", "wind_speed_10m_ms", "nearest_postcode",
                                  "distance_km"]]
    return j.orderBy(*order).limit(k)


def top_sectors(companies: DataFrame, k: int = 20) -> DataFrame:
    """The k primary SIC sectors with most north-west companies, with mean age."""
    g = companies.groupBy("sic_primary").agg(F.count(F.lit(1)).alias("company_count"),
                                             F.avg("company_age_years").alias("avg_age"))
    return g.orderBy(F.col("company_count").desc(), F.col("sic_primary").asc_nulls_last()).limit(k)


# ---------------------------------------------------------------- jobs over landed tables

def _payloads(spark, folder):
    return read_table(spark, folder, "feed_payloads")


def _lines(spark, folder):
    return read_table(spark, folder, "csv_lines")


def dim_weather_station_query(spark, folder):
    return dim_weather_station(_payloads(spark, folder))


def dim_airport_query(spark, folder):
    return dim_airport(_lines(spark, folder))


def dim_species_query(spark, folder):
    return dim_species(_payloads(spark, folder))


def dim_company_history_query(spark, folder, as_of=DEFAULT_AS_OF):
    return dim_company_history(_lines(spark, folder), as_of)


def dim_habitat_query(spark, folder):
    return dim_habitat(_payloads(spark, folder))


def geography_hierarchy_query(spark, folder):
    return geography_hierarchy(dim_location(_payloads(spark, folder)))


def airport_nearest_postcode_query(spark, folder):
    return airport_nearest_postcode(_lines(spark, folder), _payloads(spark, folder))


def station_nearest_postcode_query(spark, folder):
    return station_nearest_postcode(_payloads(spark, folder))


def species_habitat_map_query(spark, folder):
    return species_habitat_map(_payloads(spark, folder))


def owner_company_match_query(spark, folder):
    return owner_company_match(_lines(spark, folder))


def fact_weather_observation_job(spark, folder, out: str | None = None):
    """Build the weather fact from the weather records and overwrite the fact table."""
    return publish(fact_weather_observation(FD.weather_grid(_payloads(spark, folder))), "fact_weather_observation",
                   out)


def fact_wind_measurement_query(spark, folder):
    return fact_wind_measurement(FD.wind_grid(_payloads(spark, folder)))


def fact_flight_movement_query(spark, folder):
    return fact_flight_movement(FD.flight_states(_payloads(spark, folder)))


def fact_company_filing_query(spark, folder, as_of=DEFAULT_AS_OF):
    return fact_company_filing(FD.nw_companies(_lines(spark, folder), as_of))


def dim_location_job(spark, folder, out: str | None = None, as_of=DEFAULT_AS_OF):
    """Overwrite the location dimension; an empty build keeps the old table."""
    target = out or run_location(spark, "dim_location")
    dim = dim_location(_payloads(spark, folder), as_of)
    if not overwrite_unless_empty(dim, target) and not path_exists(spark, target):
        return dim.select(*LOCATION_COLUMNS)
    return read_back(spark, target).select(*LOCATION_COLUMNS)


def postcode_location_map_query(spark, folder):
    return postcode_location_map(dim_location(_payloads(spark, folder)))


def company_postcode_map_query(spark, folder):
    return company_postcode_map(_lines(spark, folder))


def weather_fact_dedup_job(spark, folder, out: str | None = None):
    """Conform the weather fact to its grain and write it partitioned by date key."""
    return publish(weather_fact_dedup(_payloads(spark, folder)), "fact_weather_observation_dedup", out,
                   partition_by=["observation_date_key"])


def weather_with_station_keys_query(spark, folder):
    return weather_with_station_keys(_payloads(spark, folder))


def station_daily_rollup_query(spark, folder):
    return station_daily_rollup(_payloads(spark, folder))


def envelope_field_average_query(spark, folder, group_field: str = "label", value_field: str = "temperature_2m"):
    from strata.sources.envelope import to_envelope

    envelope = to_envelope(FD.weather_grid(_payloads(spark, folder)))
    return envelope_field_average(envelope, group_field, value_field)


def latest_station_observations_query(spark, folder, k: int = 20):
    return latest_station_observations(_payloads(spark, folder), k)


def top_sectors_query(spark, folder, k: int = 20):
    return top_sectors(FD.nw_companies(_lines(spark, folder)), k)


def dim_date_job(spark, folder, out: str | None = None):
    """Overwrite the calendar dimension, which spans the years the feeds landed in."""
    return publish(dim_date(_payloads(spark, folder)), "dim_date", out)


# ---------------------------------------------------------------- reference SQL
# The same results stated in plain SQL (DuckDB dialect) over the landed tables
# registered as views under their names; the tests compare the jobs with them.

WEATHER_GRID_SQL = """
WITH p AS (
  SELECT payload_id, ingest_date, fetched_at, body->>'$.point_id' AS point_id, body->>'$.label' AS label,
         TRY_CAST(body->>'$.latitude' AS DOUBLE) AS latitude, TRY_CAST(body->>'$.longitude' AS DOUBLE) AS longitude,
         TRY_CAST(body->>'$.elevation' AS DOUBLE) AS elevation, body->>'$.timezone' AS timezone,
         TRY_CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) AS times,
         TRY_CAST(json_extract(body, '$.hourly.temperature_2m') AS DOUBLE[]) AS a_temperature_2m,
         TRY_CAST(json_extract(body, '$.hourly.relative_humidity_2m') AS DOUBLE[]) AS a_relative_humidity_2m,
         TRY_CAST(json_extract(body, '$.hourly.dew_point_2m') AS DOUBLE[]) AS a_dew_point_2m,
         TRY_CAST(json_extract(body, '$.hourly.apparent_temperature') AS DOUBLE[]) AS a_apparent_temperature,
         TRY_CAST(json_extract(body, '$.hourly.precipitation') AS DOUBLE[]) AS a_precipitation,
         TRY_CAST(json_extract(body, '$.hourly.rain') AS DOUBLE[]) AS a_rain,
         TRY_CAST(json_extract(body, '$.hourly.snowfall') AS DOUBLE[]) AS a_snowfall,
         TRY_CAST(json_extract(body, '$.hourly.cloud_cover') AS DOUBLE[]) AS a_cloud_cover,
         TRY_CAST(json_extract(body, '$.hourly.visibility') AS DOUBLE[]) AS a_visibility,
         TRY_CAST(json_extract(body, '$.hourly.wind_speed_10m') AS DOUBLE[]) AS a_wind_speed_10m,
         TRY_CAST(json_extract(body, '$.hourly.wind_direction_10m') AS DOUBLE[]) AS a_wind_direction_10m,
         TRY_CAST(json_extract(body, '$.hourly.wind_gusts_10m') AS DOUBLE[]) AS a_wind_gusts_10m,
         TRY_CAST(json_extract(body, '$.hourly.surface_pressure') AS DOUBLE[]) AS a_surface_pressure,
         TRY_CAST(json_extract(body, '$.hourly.uv_index') AS DOUBLE[]) AS a_uv_index,
         TRY_CAST(json_extract(body, '$.hourly.weather_code') AS DOUBLE[]) AS a_weather_code
  FROM feed_payloads
  WHERE source = 'weather' AND json_valid(body)),
h AS (SELECT *, unnest(range(CAST(coalesce(len(times), 0) AS BIGINT))) AS pos FROM p)
SELECT payload_id, point_id, label, latitude, longitude, elevation, times[pos + 1] AS timestamp,
       CAST(pos AS INTEGER) AS position, ingest_date, timezone,
       a_temperature_2m[pos + 1] AS temperature_2m,
       a_relative_humidity_2m[pos + 1] AS relative_humidity_2m,
       a_dew_point_2m[pos + 1] AS dew_point_2m,
       a_apparent_temperature[pos + 1] AS apparent_temperature,
       a_precipitation[pos + 1] AS precipitation,
       a_rain[pos + 1] AS rain,
       a_snowfall[pos + 1] AS snowfall,
       a_cloud_cover[pos + 1] AS cloud_cover,
       a_visibility[pos + 1] AS visibility,
       a_wind_speed_10m[pos + 1] AS wind_speed_10m,
       a_wind_direction_10m[pos + 1] AS wind_direction_10m,
       a_wind_gusts_10m[pos + 1] AS wind_gusts_10m,
       a_surface_pressure[pos + 1] AS surface_pressure,
       a_uv_index[pos + 1] AS uv_index,
       a_weather_code[pos + 1] AS weather_code
FROM h
"""

WEATHER_FACT_DEDUP_SQL = f"""
WITH g AS ({WEATHER_GRID_SQL.replace("SELECT payload_id, point_id,", "SELECT payload_id, fetched_at, point_id,", 1)}),
f AS (
  SELECT point_id AS station_point_id, TRY_CAST(timestamp AS TIMESTAMP) AS observation_timestamp,
         TRY_CAST(replace(substr(timestamp, 1, 10), '-', '') AS INTEGER) AS observation_date_key,
         temperature_2m AS temperature_2m_c, apparent_temperature AS apparent_temperature_c,
         relative_humidity_2m AS relative_humidity_pct, precipitation AS precipitation_mm, rain AS rain_mm,
         snowfall AS snowfall_cm, cloud_cover AS cloud_cover_pct, visibility AS visibility_m,
         wind_speed_10m AS wind_speed_10m_ms, wind_direction_10m AS wind_direction_10m_deg,
         wind_gusts_10m AS wind_gusts_10m_ms, surface_pressure AS surface_pressure_hpa, uv_index, weather_code,
         row_number() OVER (PARTITION BY point_id, TRY_CAST(timestamp AS TIMESTAMP)
                            ORDER BY ingest_date DESC, fetched_at DESC, payload_id DESC) AS rn
  FROM g)
SELECT * EXCLUDE (rn) FROM f WHERE rn = 1 AND observation_date_key IS NOT NULL
"""

STATION_DAILY_ROLLUP_SQL = f"""
WITH d AS ({WEATHER_FACT_DEDUP_SQL}),
codes AS (
  SELECT station_point_id, observation_date_key, weather_code,
         row_number() OVER (PARTITION BY station_point_id, observation_date_key
                            ORDER BY count(*) DESC, weather_code ASC) AS rn
  FROM d WHERE weather_code IS NOT NULL GROUP BY station_point_id, observation_date_key, weather_code)
SELECT d.station_point_id, d.observation_date_key, count(*) AS hour_count,
       avg(temperature_2m_c) AS temperature_2m_c, avg(apparent_temperature_c) AS apparent_temperature_c,
       avg(relative_humidity_pct) AS relative_humidity_pct, sum(precipitation_mm) AS precipitation_mm,
       sum(rain_mm) AS rain_mm, sum(snowfall_cm) AS snowfall_cm, avg(cloud_cover_pct) AS cloud_cover_pct,
       avg(visibility_m) AS visibility_m, avg(wind_speed_10m_ms) AS wind_speed_10m_ms,
       avg(wind_direction_10m_deg) AS wind_direction_10m_deg, max(wind_gusts_10m_ms) AS wind_gusts_10m_ms,
       avg(surface_pressure_hpa) AS surface_pressure_hpa, max(uv_index) AS uv_index,
       any_value(codes.weather_code) AS weather_code
FROM d LEFT JOIN codes ON codes.station_point_id IS NOT DISTINCT FROM d.station_point_id
                      AND codes.observation_date_key = d.observation_date_key AND codes.rn = 1
GROUP BY d.station_point_id, d.observation_date_key
"""


def _hourly_grid_sql(source: str, variables: list[str], with_timezone: bool) -> str:
    arrays = ",\n".join(f"         TRY_CAST(json_extract(body, '$.hourly.{v}') AS DOUBLE[]) AS a_{v}" for v in variables)
    picks = ", ".join(f"a_{v}[pos + 1] AS {v}" for v in variables)
    tz = ", timezone" if with_timezone else ""
    return f"""
WITH p AS (
  SELECT payload_id, ingest_date, fetched_at, body->>'$.point_id' AS point_id, body->>'$.label' AS label,
         TRY_CAST(body->>'$.latitude' AS DOUBLE) AS latitude, TRY_CAST(body->>'$.longitude' AS DOUBLE) AS longitude,
         TRY_CAST(body->>'$.elevation' AS DOUBLE) AS elevation, body->>'$.timezone' AS timezone,
         TRY_CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) AS times,
{arrays}
  FROM feed_payloads
  WHERE source = '{source}' AND json_valid(body)),
h AS (SELECT *, unnest(range(CAST(coalesce(len(times), 0) AS BIGINT))) AS pos FROM p)
SELECT payload_id, point_id, label, latitude, longitude, elevation, times[pos + 1] AS timestamp,
       CAST(pos AS INTEGER) AS position, ingest_date{tz}, {picks}
FROM h
"""


WIND_GRID_SQL = f"""
SELECT *, CASE WHEN wind_speed_80m > 0 THEN round(0.5 * 1.225 * pow(wind_speed_80m, 3), 2) END
         AS wind_power_density_80m
FROM ({_hourly_grid_sql("wind", ["wind_speed_10m", "wind_speed_80m", "wind_speed_120m", "wind_direction_10m",
                                 "wind_direction_80m", "wind_direction_120m", "wind_gusts_10m", "temperature_2m",
                                 "surface_pressure"], False)})
"""

FACT_WIND_SQL = f"""
SELECT point_id, TRY_CAST(timestamp AS TIMESTAMP) AS measurement_timestamp,
       TRY_CAST(replace(substr(timestamp, 1, 10), '-', '') AS INTEGER) AS measurement_date_key,
       wind_speed_10m AS wind_speed_10m_ms, wind_speed_80m AS wind_speed_80m_ms,
       wind_speed_120m AS wind_speed_120m_ms, wind_direction_10m AS wind_direction_10m_deg,
       wind_direction_80m AS wind_direction_80m_deg, wind_direction_120m AS wind_direction_120m_deg,
       wind_gusts_10m AS wind_gusts_10m_ms, wind_power_density_80m AS wind_power_density_80m_wm2
FROM ({WIND_GRID_SQL})
WHERE TRY_CAST(replace(substr(timestamp, 1, 10), '-', '') AS INTEGER) IS NOT NULL
"""

FACT_WEATHER_OBSERVATION_SQL = f"""
SELECT point_id AS station_point_id, TRY_CAST(timestamp AS TIMESTAMP) AS observation_timestamp,
       TRY_CAST(replace(substr(timestamp, 1, 10), '-', '') AS INTEGER) AS observation_date_key,
       temperature_2m AS temperature_2m_c, apparent_temperature AS apparent_temperature_c,
       relative_humidity_2m AS relative_humidity_pct, precipitation AS precipitation_mm, rain AS rain_mm,
       snowfall AS snowfall_cm, cloud_cover AS cloud_cover_pct, visibility AS visibility_m,
       wind_speed_10m AS wind_speed_10m_ms, wind_direction_10m AS wind_direction_10m_deg,
       wind_gusts_10m AS wind_gusts_10m_ms, surface_pressure AS surface_pressure_hpa, uv_index, weather_code
FROM ({WEATHER_GRID_SQL})
WHERE TRY_CAST(replace(substr(timestamp, 1, 10), '-', '') AS INTEGER) IS NOT NULL
"""

ENVELOPE_FIELD_AVERAGE_SQL = f"""
SELECT label, avg(temperature_2m) AS avg_value FROM ({WEATHER_GRID_SQL}) GROUP BY label
"""

DIM_WEATHER_STATION_SQL = f"""
SELECT row_number() OVER (ORDER BY point_id) AS station_sk, point_id, label, latitude, longitude,
       elevation AS elevation_m,
       CASE WHEN contains(lower(label), 'airport') OR contains(lower(label), 'aerodrome') THEN 'aviation'
            WHEN contains(lower(label), 'coastal') OR contains(lower(label), 'bay') THEN 'coastal'
            WHEN contains(lower(label), 'hill') OR contains(lower(label), 'orme') THEN 'elevated'
            ELSE 'urban' END AS station_type,
       CAST(NULL AS VARCHAR) AS nearest_postcode
FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY ingest_date, payload_id, position) AS rn
      FROM ({WEATHER_GRID_SQL}))
WHERE rn = 1
"""

DIM_SPECIES_SQL = f"""
WITH s AS (
  SELECT species_code, common_name, scientific_name,
         row_number() OVER (PARTITION BY species_code
                            ORDER BY ingest_date DESC, payload_id DESC, common_name ASC) AS rn
  FROM ({FD.BIRD_SIGHTINGS_SQL})),
latest AS (SELECT * FROM s WHERE rn = 1),
ph AS (SELECT lower(species_name) AS k, min(url_original) AS photo_url FROM ({FD.BIRD_PHOTOS_SQL}) GROUP BY 1)
SELECT row_number() OVER (ORDER BY species_code) AS species_sk, species_code, common_name, scientific_name,
       ph.photo_url IS NOT NULL AS is_signature_species, ph.photo_url,
       CAST(NULL AS VARCHAR) AS family, CAST(NULL AS VARCHAR) AS order_name, CAST(NULL AS VARCHAR) AS habitat,
       CAST(NULL AS VARCHAR) AS conservation_status
FROM latest LEFT JOIN ph ON ph.k = lower(latest.common_name)
"""

SPECIES_HABITAT_MAP_SQL = f"""
WITH s AS (
  SELECT species_code, common_name,
         row_number() OVER (PARTITION BY species_code ORDER BY ingest_date, payload_id, common_name) AS rn
  FROM ({FD.BIRD_SIGHTINGS_SQL})),
first AS (SELECT species_code, common_name FROM s WHERE rn = 1),
parts AS (
  SELECT DISTINCT habitat_id, name AS habitat_name, lower(trim(part)) AS part
  FROM (SELECT habitat_id, name, unnest(string_split(coalesce(key_species, ''), ',')) AS part
        FROM ({FD.PROTECTED_SITES_SQL}))
  WHERE lower(trim(part)) <> ''),
m AS (
  SELECT DISTINCT ON (species_code, habitat_id) species_code, common_name, habitat_id, habitat_name
  FROM first JOIN parts ON lower(first.common_name) = parts.part
  ORDER BY species_code, habitat_id, habitat_name)
SELECT species_code, common_name, habitat_id, habitat_name, 'primary' AS affinity, 'all_year' AS season FROM m
UNION ALL
SELECT species_code, common_name, 'general_nw', 'General NW England', 'secondary', 'all_year'
FROM first WHERE species_code NOT IN (SELECT species_code FROM m)
"""

# Location dimension at the default as-of date 2026-06-30.
DIM_LOCATION_SQL = f"""
WITH r AS (
  SELECT pr.*, fp.fetched_at FROM ({FD.POSTCODE_RECORDS_SQL}) pr JOIN feed_payloads fp USING (payload_id)
  WHERE record_type = 'postcode' AND length(trim(coalesce(postcode, ''))) > 0),
f AS (SELECT *, row_number() OVER (PARTITION BY postcode ORDER BY ingest_date, fetched_at, payload_id) AS rn FROM r)
SELECT row_number() OVER (ORDER BY postcode) AS location_sk, postcode, outcode, incode, latitude, longitude,
       eastings, northings, country AS country_name, region AS region_name, admin_county, admin_district,
       admin_ward, parish, parliamentary_constituency, lsoa, msoa, ccg, nuts, pfa, DATE '2026-06-30' AS valid_from,
       DATE '9999-12-31' AS valid_to, true AS is_current
FROM f WHERE rn = 1
"""

POSTCODE_LOCATION_MAP_SQL = f"""
SELECT postcode, location_sk, outcode, latitude, longitude FROM ({DIM_LOCATION_SQL})
WHERE length(trim(coalesce(postcode, ''))) > 0
"""

_HAVERSINE_SQL = """2 * 6371.0 * atan2(sqrt(least({a}, 1.0)), sqrt(1 - least({a}, 1.0)))""".format(
    a="(pow(sin(radians(l.latitude - s.latitude) / 2), 2) + cos(radians(s.latitude)) * cos(radians(l.latitude))"
      " * pow(sin(radians(l.longitude - s.longitude) / 2), 2))")

# Brute force over all (station, location) pairs: a statement of the result,
# not how the job computes it.
STATION_NEAREST_POSTCODE_SQL = f"""
WITH s AS (SELECT point_id, label, latitude, longitude FROM ({DIM_WEATHER_STATION_SQL})
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
l AS (SELECT postcode, latitude, longitude FROM ({DIM_LOCATION_SQL})
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND postcode IS NOT NULL),
b AS (SELECT s.point_id, min(({_HAVERSINE_SQL}, l.postcode)) AS best FROM s CROSS JOIN l GROUP BY s.point_id)
SELECT s.point_id, s.label, coalesce(b.best[2], '') AS nearest_postcode, round(b.best[1], 2) AS distance_km
FROM s LEFT JOIN b USING (point_id)
"""

GEOGRAPHY_HIERARCHY_SQL = f"""
WITH d AS (SELECT country_name AS c1, region_name AS c2, admin_county AS c3, admin_district AS c4,
                  admin_ward AS c5, postcode AS c6 FROM ({DIM_LOCATION_SQL})),
n AS (
  SELECT 1 AS level, c1 AS name, concat_ws('|', c1) AS path, NULL AS parent_level, NULL AS parent_path
  FROM d WHERE c1 IS NOT NULL
  UNION ALL
  SELECT 2, c2, concat_ws('|', c1, c2), CASE WHEN c1 IS NOT NULL THEN 1 END, concat_ws('|', c1)
  FROM d WHERE c2 IS NOT NULL
  UNION ALL
  SELECT 3, c3, concat_ws('|', c1, c2, c3), CASE WHEN c2 IS NOT NULL THEN 2 WHEN c1 IS NOT NULL THEN 1 END,
         concat_ws('|', c1, c2)
  FROM d WHERE c3 IS NOT NULL
  UNION ALL
  SELECT 4, c4, concat_ws('|', c1, c2, c3, c4),
         CASE WHEN c3 IS NOT NULL THEN 3 WHEN c2 IS NOT NULL THEN 2 WHEN c1 IS NOT NULL THEN 1 END,
         concat_ws('|', c1, c2, c3)
  FROM d WHERE c4 IS NOT NULL
  UNION ALL
  SELECT 5, c5, concat_ws('|', c1, c2, c3, c4, c5),
         CASE WHEN c4 IS NOT NULL THEN 4 WHEN c3 IS NOT NULL THEN 3 WHEN c2 IS NOT NULL THEN 2
              WHEN c1 IS NOT NULL THEN 1 END,
         concat_ws('|', c1, c2, c3, c4)
  FROM d WHERE c5 IS NOT NULL
  UNION ALL
  SELECT 6, c6, concat_ws('|', c1, c2, c3, c4, c5, c6),
         CASE WHEN c5 IS NOT NULL THEN 5 WHEN c4 IS NOT NULL THEN 4 WHEN c3 IS NOT NULL THEN 3
              WHEN c2 IS NOT NULL THEN 2 WHEN c1 IS NOT NULL THEN 1 END,
         concat_ws('|', c1, c2, c3, c4, c5)
  FROM d WHERE c6 IS NOT NULL)
SELECT DISTINCT md5(CAST(level AS VARCHAR) || '|' || path) AS node_id, CAST(level AS INTEGER) AS level, name,
       CASE WHEN parent_level IS NOT NULL THEN md5(CAST(parent_level AS VARCHAR) || '|' || parent_path) END
         AS parent_id,
       path
FROM n
"""

WEATHER_WITH_STATION_KEYS_SQL = f"""
SELECT f.station_point_id, st.station_sk, f.observation_timestamp,
       CASE WHEN f.observation_date_key // 10000 BETWEEN (SELECT min(year(ingest_date)) FROM feed_payloads)
                                                  AND (SELECT max(year(ingest_date)) FROM feed_payloads)
            THEN f.observation_date_key END AS date_key,
       f.temperature_2m_c, f.apparent_temperature_c, f.relative_humidity_pct, f.precipitation_mm, f.rain_mm,
       f.snowfall_cm, f.cloud_cover_pct, f.visibility_m, f.wind_speed_10m_ms, f.wind_direction_10m_deg,
       f.wind_gusts_10m_ms, f.surface_pressure_hpa, f.uv_index, f.weather_code
FROM ({WEATHER_FACT_DEDUP_SQL}) f
LEFT JOIN ({DIM_WEATHER_STATION_SQL}) st ON st.point_id = f.station_point_id
"""

LATEST_STATION_OBSERVATIONS_SQL = f"""
SELECT f.observation_timestamp, f.station_point_id, f.temperature_2m_c, f.precipitation_mm, f.wind_speed_10m_ms,
       b.nearest_postcode, b.distance_km
FROM ({FACT_WEATHER_OBSERVATION_SQL}) f JOIN ({STATION_NEAREST_POSTCODE_SQL}) b ON f.station_point_id = b.point_id
ORDER BY f.observation_timestamp DESC NULLS LAST, f.station_point_id ASC NULLS FIRST,
         f.temperature_2m_c ASC NULLS FIRST, f.precipitation_mm ASC NULLS FIRST, f.wind_speed_10m_ms ASC NULLS FIRST,
         b.nearest_postcode ASC NULLS FIRST, b.distance_km ASC NULLS FIRST
LIMIT 20
"""

FACT_FLIGHT_MOVEMENT_SQL = f"""
SELECT icao24, make_timestamp(snapshot_time * 1000000) AS snapshot_timestamp,
       CAST(strftime(make_timestamp(snapshot_time * 1000000), '%Y%m%d') AS INTEGER) AS snapshot_date_key,
       CAST(NULL AS VARCHAR) AS nearest_airport_icao, coalesce(baro_altitude, geo_altitude) AS altitude_m,
       velocity AS velocity_ms, vertical_rate AS vertical_rate_ms, true_track AS heading_deg,
       coalesce(on_ground, false) AS on_ground, latitude, longitude, trim(callsign) AS callsign, origin_country
FROM ({FD.FLIGHT_STATES_SQL})
"""

FACT_COMPANY_FILING_SQL = f"""
SELECT company_number, company_name, CAST(strftime(incorporation_date, '%Y%m%d') AS INTEGER) AS filing_date_key,
       postcode AS registered_postcode, company_status, company_category, sic_primary, account_category,
       1 AS filing_count, 'REGISTRATION' AS filing_type, CAST(NULL AS VARCHAR) AS filing_category
FROM ({FD.NW_COMPANIES_SQL})
"""

COMPANY_POSTCODE_MAP_SQL = f"""
SELECT company_number, company_name, postcode AS registered_postcode, array_to_string(sic_codes, ',') AS sic_codes,
       sic_primary, company_age_years, company_status
FROM (SELECT *, row_number() OVER (PARTITION BY company_number ORDER BY file_name, line_no) AS rn
      FROM ({FD.NW_COMPANY_LINES_SQL}))
WHERE rn = 1
"""

DIM_AIRPORT_SQL = f"""
WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ident ORDER BY line_no DESC) AS rn
                          FROM ({FD.AIRPORT_LINES_SQL})) WHERE rn = 1),
rw AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no) AS rn
                      FROM ({FD.RUNWAY_LINES_SQL})) WHERE rn = 1),
per AS (
  SELECT airport_ident AS ident, CAST(count(*) AS INTEGER) AS num_runways,
         max((coalesce(TRY_CAST(trim(length_ft) AS INTEGER), -1), -coalesce(TRY_CAST(id AS BIGINT), 0), surface))
           AS longest
  FROM rw GROUP BY airport_ident),
j AS (SELECT a.*, per.num_runways, per.longest FROM a LEFT JOIN per USING (ident))
SELECT row_number() OVER (ORDER BY ident) AS airport_sk, ident AS icao_code, iata_code, name AS airport_name,
       type AS airport_type, latitude_deg, longitude_deg,
       CASE WHEN coalesce(trim(elevation_ft), '') = '' THEN 0 ELSE TRY_CAST(trim(elevation_ft) AS INTEGER) END
         AS elevation_ft,
       municipality, coalesce(scheduled_service, '') = 'yes' AS scheduled_service, iso_country, iso_region,
       in_nw_england, is_key_nw, coalesce(num_runways, 0) AS num_runways,
       CASE WHEN longest[1] > 0 THEN longest[1] END AS longest_runway_ft,
       coalesce(CASE WHEN longest[1] > 0 THEN longest[3] END, '') AS runway_surface,
       CAST(NULL AS VARCHAR) AS nearest_postcode
FROM j
"""

AIRPORT_NEAREST_POSTCODE_SQL = f"""
WITH s AS (SELECT icao_code, airport_name, latitude_deg AS latitude, longitude_deg AS longitude
           FROM ({DIM_AIRPORT_SQL}) WHERE latitude_deg IS NOT NULL AND longitude_deg IS NOT NULL),
l AS (SELECT postcode, latitude, longitude FROM ({DIM_LOCATION_SQL})
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND postcode IS NOT NULL),
b AS (SELECT s.icao_code, min(({_HAVERSINE_SQL}, l.postcode)) AS best FROM s CROSS JOIN l GROUP BY s.icao_code)
SELECT s.icao_code, s.airport_name, coalesce(b.best[2], '') AS nearest_postcode, s.latitude AS latitude_deg,
       s.longitude AS longitude_deg, round(b.best[1], 2) AS distance_km
FROM s LEFT JOIN b USING (icao_code)
"""

# Brute force over all (owner, company name) pairs: a statement of the result,
# not how the job computes it.
OWNER_COMPANY_MATCH_SQL = f"""
WITH o AS (SELECT DISTINCT trim(registered_owner) AS registered_owner FROM ({FD.BUSINESS_JETS_SQL})
           WHERE length(coalesce(trim(registered_owner), '')) > 0),
i AS (SELECT upper(trim(company_name)) AS name, max(company_number) AS company_number
      FROM ({FD.NW_COMPANIES_SQL}) WHERE length(coalesce(upper(trim(company_name)), '')) > 0 GROUP BY 1),
p AS (
  SELECT o.registered_owner, i.name, i.company_number,
         least(length(upper(o.registered_owner)), length(i.name))
           / greatest(length(upper(o.registered_owner)), length(i.name)) AS score
  FROM o CROSS JOIN i
  WHERE contains(upper(o.registered_owner), i.name) OR contains(i.name, upper(o.registered_owner))),
b AS (SELECT *, row_number() OVER (PARTITION BY registered_owner ORDER BY score DESC, name) AS rn
      FROM p WHERE score > 0.6)
SELECT registered_owner, company_number, name AS company_name, round(score, 3) AS match_confidence,
       CASE WHEN round(score, 3) = 1.0 THEN 'exact' ELSE 'fuzzy' END AS match_method
FROM b WHERE rn = 1
"""

DIM_HABITAT_SQL = f"""
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY habitat_id ORDER BY name) AS rn
                          FROM ({FD.SITE_FEATURES_MERGED_SQL})) WHERE rn = 1),
l AS (SELECT postcode, latitude, longitude FROM ({DIM_LOCATION_SQL})
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND postcode IS NOT NULL),
q AS (SELECT habitat_id, lat AS latitude, lon AS longitude FROM s WHERE lat IS NOT NULL AND lon IS NOT NULL),
b AS (SELECT s.habitat_id, min(({_HAVERSINE_SQL}, l.postcode)) AS best FROM q s CROSS JOIN l GROUP BY s.habitat_id)
SELECT row_number() OVER (ORDER BY s.habitat_id) AS habitat_sk, s.habitat_id, s.name AS habitat_name, s.biome,
       s.landscape_type, s.habitat_category, s.designation, s.status, s.area_hectares, s.lat, s.lon,
       coalesce(b.best[2], '') AS nearest_postcode, round(b.best[1], 2) AS distance_km
FROM s LEFT JOIN b USING (habitat_id)
"""

DIM_COMPANY_HISTORY_SQL = f"""
WITH c AS ({FD.NW_COMPANY_LINES_SQL}),
last AS (SELECT company_number, max((file_name, line_no)) AS lk FROM c GROUP BY company_number),
d AS (
  SELECT {", ".join("c." + x for x in FD.COMPANY_OUTPUT)},
         bool_or(c.file_name = last.lk[1] AND c.line_no = last.lk[2]) AS is_current
  FROM c JOIN last USING (company_number)
  GROUP BY {", ".join("c." + x for x in FD.COMPANY_OUTPUT)})
SELECT md5(company_number || '|' || company_name || '|' || array_to_string(sic_codes, ',') || '|' || postcode)
         AS company_sk,
       company_number, company_name, company_status, company_category, incorporation_date, postcode,
       array_to_string(sic_codes, ',') AS sic_codes, sic_primary, account_category, has_charges, is_current,
       CAST(NULL AS VARCHAR) AS company_origin, CAST(NULL AS VARCHAR) AS insolvency_status,
       CAST(NULL AS BOOLEAN) AS accounts_overdue
FROM d
"""
