"""Open-data feeds: landed API responses and CSV files to raw records.

Every job starts from landed data (``feed_payloads`` for API responses,
``csv_lines`` for CSV files); fetching is outside this library.  Bodies that
are not valid JSON are skipped.  Arrays in a response become rows with
``posexplode``/``explode`` and positional ``get``, so a response's work is
spread over tasks with the rest of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from strata.functions.dates import date_literal
from strata.functions.jsonx import is_json_array, is_json_object
from strata.settings import DEFAULT_AS_OF, DEFAULT_RUN_TS
from strata.sources.csv_lines import csv_records, field
from strata.sources.envelope import run_manifest, to_envelope
from strata.sources.sinks import append, append_run, publish, run_location
from strata.sources.tables import read_table

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()

WEATHER_VARIABLES = [
    "temperature_2m", "relative_humidity_2m", "dew_point_2m", "apparent_temperature", "precipitation", "rain",
    "snowfall", "cloud_cover", "visibility", "wind_speed_10m", "wind_direction_10m", "wind_gusts_10m",
    "surface_pressure", "uv_index", "weather_code",
]
WIND_VARIABLES = [
    "wind_speed_10m", "wind_speed_80m", "wind_speed_120m", "wind_direction_10m", "wind_direction_80m",
    "wind_direction_120m", "wind_gusts_10m", "temperature_2m", "surface_pressure",
]
AIR_DENSITY = 1.225  # kg/m3, sea-level standard air, for wind power density

# North-west England boxes (inclusive): (lat_min, lat_max, lon_min, lon_max).
AIRPORT_BOX = (52.5, 55.0, -4.0, -1.5)
FLIGHT_BOX = (52.5, 54.5, -3.5, -1.5)
SITE_BOX = (53.0, 55.8, -3.6, -1.8)

# Key north-west airports (ICAO codes).
KEY_NW_AIRPORTS = ["EGCC", "EGGP", "EGNR", "EGCB", "EGNH", "EGNC", "EGNM", "EGTC"]

# North-west postcode areas; a postcode qualifies when one is followed by a digit.
NW_POSTCODE_AREAS = ["M", "BL", "OL", "SK", "WN", "WA", "L", "CH", "BB", "PR", "FY", "LA", "CA", "CW"]

# Business-jet keywords matched in upper(manufacturer + ' ' + type).
JET_KEYWORDS = ["CESSNA CITATION", "BOMBARDIER", "GULFSTREAM", "DASSAULT FALCON", "EMBRAER", "LEARJET", "HAWKER",
                "BEECHCRAFT KING AIR", "PILATUS PC-12", "PILATUS PC-24", "HONDAJET", "ECLIPSE", "RAYTHEON"]
OLD_JET_YEARS = 15

# Bird-sighting region codes and their counties.
REGION_COUNTIES = {
    "GB-ENG-LAN": "Lancashire",
    "GB-ENG-CMA": "Cumbria",
    "GB-ENG-GTM": "Greater Manchester",
    "GB-ENG-MSY": "Merseyside",
    "GB-ENG-CHE": "Cheshire",
}


def _in_box(lat: Column, lon: Column, box) -> Column:
    lat_min, lat_max, lon_min, lon_max = box
    return lat.between(lat_min, lat_max) & lon.between(lon_min, lon_max)


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def source_rows(payloads: DataFrame, source: str, valid=is_json_object) -> DataFrame:
    """Landed responses of one source whose body parses (as an object by default)."""
    return payloads.where((F.col("source") == source) & valid(F.col("body")))


# ---------------------------------------------------------------- hourly grids

def _grid_schema(variables: list[str]) -> T.StructType:
    hourly = T.StructType([T.StructField("time", T.ArrayType(S))] +
                          [T.StructField(v, T.ArrayType(D)) for v in variables])
    return T.StructType([T.StructField("point_id", S), T.StructField("label", S), T.StructField("latitude", D),
                         T.StructField("longitude", D), T.StructField("elevation", D),
                         T.StructField("timezone", S), T.StructField("hourly", hourly),
                         T.StructField("hourly_data", T.ArrayType(T.StructType(
                             [T.StructField("timestamp", S), T.StructField("time", S)]
                             + [T.StructField(v, D) for v in variables])))])


def hourly_grid(payloads: DataFrame, source: str, variables: list[str], with_timezone: bool = True,
                extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of hourly.time in every valid response of ``source``;
    each variable takes the value at the same index (null when its array is
    shorter, absent or holds null).  A response may hold its hours as whole
    records in hourly_data instead; then each of these is a row."""
    rows = source_rows(payloads, source).select(
        "payload_id", "ingest_date", *extra_cols, F.from_json("body", _grid_schema(variables)).alias("b"))
    times = F.coalesce("b.hourly.time", F.transform("b.hourly_data", lambda hour: F.coalesce(hour["timestamp"], hour["time"])))
    exploded = rows.select("payload_id", "ingest_date", *extra_cols, "b",
                           F.posexplode(times).alias("position", "timestamp"))
    head = [F.col("payload_id"), F.col("b.point_id").alias("point_id"), F.col("b.label").alias("label"),
            F.col("b.latitude").alias("latitude"), F.col("b.longitude").alias("longitude"),
            F.col("b.elevation").alias("elevation"), F.col("timestamp"),
            F.col("position").cast("int").alias("position"), F.col("ingest_date")]
    if with_timezone:
        head.append(F.col("b.timezone").alias("timezone"))
    in_record = F.when(F.col("b.hourly.time").isNull(), F.get("b.hourly_data", F.col("position")))
    values = [F.coalesce(F.get(F.col(f"b.hourly.{v}"), F.col("position")), in_record[v]).alias(v) for v in variables]
    return exploded.select(*head, *values, *extra_cols)


def weather_grid(payloads: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Hourly weather records, one per point and hour of every response."""
    return hourly_grid(payloads, "weather", WEATHER_VARIABLES, True, extra_cols)


def wind_power_density(speed: Column) -> Column:
    """0.5 * air density * v^3 in W/m2, 2 dp; null unless the speed is positive."""
    return F.when(speed > 0, F.round(F.lit(0.5 * AIR_DENSITY) * F.pow(speed, 3), 2))


def wind_grid(payloads: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Hourly wind records with 80 m power density."""
    g = hourly_grid(payloads, "wind", WIND_VARIABLES, False, extra_cols)
    return g.withColumn("wind_power_density_80m", wind_power_density(F.col("wind_speed_80m")))


# ---------------------------------------------------------------- postcodes

_POSTCODE_FIELDS = ["postcode", "outcode", "incode", "country", "region", "admin_district", "admin_county",
                    "admin_ward", "parish", "parliamentary_constituency", "lsoa", "msoa", "ced", "ccg", "nuts",
                    "pfa"]
POSTCODE_SCHEMA = T.StructType([T.StructField("status", I), T.StructField("result", T.StructType(
    [T.StructField(f, S) for f in _POSTCODE_FIELDS] +
    [T.StructField("latitude", D), T.StructField("longitude", D), T.StructField("quality", I),
     T.StructField("eastings", I), T.StructField("northings", I)]))])
_OUTCODE_LISTS = ["admin_district", "admin_county", "admin_ward", "parish", "parliamentary_constituency", "country"]
OUTCODE_SCHEMA = T.StructType([T.StructField("outcode", S), T.StructField("prefix", S), T.StructField(
    "result", T.StructType([T.StructField("latitude", D), T.StructField("longitude", D)] +
                           [T.StructField(f, T.ArrayType(S)) for f in _OUTCODE_LISTS]))])

POSTCODE_COLUMNS = ["payload_id", "record_type", "postcode", "outcode", "incode", "prefix", "country", "region",
                    "admin_district", "admin_county", "admin_ward", "parish", "parliamentary_constituency", "lsoa",
                    "msoa", "ccg", "nuts", "pfa", "latitude", "longitude", "quality", "eastings", "northings",
                    "admin_district_list", "admin_county_list", "admin_ward_list", "parish_list",
                    "constituency_list", "country_list", "ingest_date"]


def postcode_records(payloads: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Postcode and outcode responses unwrapped into one tagged record set;
    responses with a null result are dropped."""
    null_list = F.lit(None).cast(T.ArrayType(S))
    pc = (source_rows(payloads, "postcodes")
          .select("payload_id", "ingest_date", *extra_cols, F.from_json("body", POSTCODE_SCHEMA).alias("b"))
          .where(F.col("b.result").isNotNull()))
    pc = pc.select(
        "payload_id", F.lit("postcode").alias("record_type"),
        *[F.col(f"b.result.{f}").alias(f) for f in ["postcode", "outcode", "incode"]],
        F.lit(None).cast(S).alias("prefix"),
        *[F.col(f"b.result.{f}").alias(f) for f in ["country", "region", "admin_district", "admin_county",
                                                     "admin_ward", "parish", "parliamentary_constituency", "lsoa",
                                                     "msoa", "ccg", "nuts", "pfa", "latitude", "longitude",
                                                     "quality", "eastings", "northings"]],
        *[null_list.alias(c) for c in ["admin_district_list", "admin_county_list", "admin_ward_list",
                                       "parish_list", "constituency_list", "country_list"]],
        "ingest_date", *extra_cols)
    oc = (source_rows(payloads, "outcodes")
          .select("payload_id", "ingest_date", *extra_cols, F.from_json("body", OUTCODE_SCHEMA).alias("b"))
          .where(F.col("b.result").isNotNull()))
    nulls = {c: F.lit(None).cast(S) for c in ["postcode", "incode", "country", "region", "admin_district",
                                             "admin_county", "admin_ward", "parish", "parliamentary_constituency",
                                             "lsoa", "msoa", "ccg", "nuts", "pfa"]}
    oc = oc.select(
        "payload_id", F.lit("outcode").alias("record_type"), nulls["postcode"].alias("postcode"),
        F.col("b.outcode").alias("outcode"), nulls["incode"].alias("incode"), F.col("b.prefix").alias("prefix"),
        *[nulls[c].alias(c) for c in ["country", "region", "admin_district", "admin_county", "admin_ward", "parish",
                                      "parliamentary_constituency", "lsoa", "msoa", "ccg", "nuts", "pfa"]],
        F.col("b.result.latitude").alias("latitude"), F.col("b.result.longitude").alias("longitude"),
        F.lit(None).cast(I).alias("quality"), F.lit(None).cast(I).alias("eastings"),
        F.lit(None).cast(I).alias("northings"),
        F.col("b.result.admin_district").alias("admin_district_list"),
        F.col("b.result.admin_county").alias("admin_county_list"),
        F.col("b.result.admin_ward").alias("admin_ward_list"), F.col("b.result.parish").alias("parish_list"),
        F.col("b.result.parliamentary_constituency").alias("constituency_list"),
        F.col("b.result.country").alias("country_list"), "ingest_date", *extra_cols)
    return pc.unionByName(oc)


# ---------------------------------------------------------------- airports CSV

AIRPORT_FIELDS = ["id", "ident", "type", "name", "latitude_deg", "longitude_deg", "elevation_ft", "continent",
                  "iso_country", "iso_region", "municipality", "scheduled_service", "gps_code", "iata_code",
                  "local_code", "home_link", "keywords"]
RUNWAY_FIELDS = ["id", "airport_ref", "airport_ident", "length_ft", "width_ft", "surface", "lighted", "closed",
                 "le_ident", "he_ident"]
FREQUENCY_FIELDS = ["id", "airport_ref", "airport_ident", "type", "description", "frequency_mhz"]


def airports(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """GB airports from the landed airports CSV with cleaned coordinates and
    north-west flags.  An unreadable coordinate nulls both; 0 is valid."""
    rec = csv_records(lines, "airports/airports.csv")
    raw = rec.select("line_no", *[field(f).alias(f) for f in AIRPORT_FIELDS]).where(F.col("iso_country") == "GB")
    lat, lon = F.col("latitude_deg").try_cast("double"), F.col("longitude_deg").try_cast("double")
    both = lat.isNotNull() & lon.isNotNull()
    out = raw.withColumn("latitude_deg", F.when(both, lat)).withColumn("longitude_deg", F.when(both, lon))
    out = out.withColumn("in_nw_england", _flag(_in_box(F.col("latitude_deg"), F.col("longitude_deg"),
                                                        AIRPORT_BOX)))
    out = out.withColumn("is_key_nw", _flag(F.col("ident").isin(*KEY_NW_AIRPORTS)))
    cols = AIRPORT_FIELDS + ["in_nw_england", "is_key_nw"]
    return out.select(*(["line_no"] if keep_line else []), *cols)


AIRPORT_RECORD_COLUMNS = ["record_type", "id", "airport_ref", "airport_ident", "ident", "name", "length_ft",
                          "width_ft", "surface", "lighted", "closed", "le_ident", "he_ident", "type",
                          "description", "frequency_mhz", "latitude_deg", "longitude_deg", "iso_country",
                          "in_nw_england", "is_key_nw"]


def airport_records(lines: DataFrame) -> DataFrame:
    """Runways and frequencies (unfiltered, repeats kept) with the GB airports,
    as one record set tagged by record_type; absent columns are null."""
    runways = csv_records(lines, "airports/runways.csv").select(
        F.lit("runway").alias("record_type"), *[field(f).alias(f) for f in RUNWAY_FIELDS])
    freqs = csv_records(lines, "airports/airport-frequencies.csv").select(
        F.lit("frequency").alias("record_type"), *[field(f).alias(f) for f in FREQUENCY_FIELDS])
    apts = airports(lines).select(F.lit("airport").alias("record_type"), "id", "ident", "name", "type",
                                  "latitude_deg", "longitude_deg", "iso_country", "in_nw_england", "is_key_nw")
    u = runways.unionByName(freqs, allowMissingColumns=True).unionByName(apts, allowMissingColumns=True)
    return u.select(*[F.col(c) if c in u.columns else F.lit(None).cast(S).alias(c) for c in AIRPORT_RECORD_COLUMNS])


def runways(lines: DataFrame) -> DataFrame:
    return csv_records(lines, "airports/runways.csv").select("line_no", *[field(f).alias(f) for f in RUNWAY_FIELDS])


def frequencies(lines: DataFrame) -> DataFrame:
    return csv_records(lines, "airports/airport-frequencies.csv").select(
        "line_no", *[field(f).alias(f) for f in FREQUENCY_FIELDS])


# ---------------------------------------------------------------- company register CSV

COMPANY_COLUMNS = {
    "company_number": "CompanyNumber", "company_name": "CompanyName", "company_status": "CompanyStatus",
    "company_category": "CompanyCategory", "incorporation_raw": "IncorporationDate",
    "postcode": "RegAddress.PostCode", "post_town": "RegAddress.PostTown", "county": "RegAddress.County",
    "sic_1": "SICCode.SicText_1", "sic_2": "SICCode.SicText_2", "sic_3": "SICCode.SicText_3",
    "sic_4": "SICCode.SicText_4", "account_category": "Accounts.AccountCategory",
    "mort_charges_raw": "Mortgages.NumMortCharges", "uri": "URI",
}
COMPANY_OUTPUT = ["company_number", "company_name", "company_status", "company_category", "incorporation_date",
                  "postcode", "post_town", "county", "sic_codes", "sic_primary", "account_category",
                  "num_mort_charges", "has_charges", "company_age_years", "uri"]


def nw_postcode(postcode: Column) -> Column:
    areas = "|".join(NW_POSTCODE_AREAS)
    return F.upper(F.trim(postcode)).rlike(f"^({areas})[0-9]")


def nw_companies(lines: DataFrame, as_of=DEFAULT_AS_OF, keep_position: bool = False) -> DataFrame:
    """Register rows with a company number and a north-west postcode, SIC codes
    packed (blanks removed, in order), age in whole 365-day years at as_of and
    a charges flag."""
    rec = csv_records(lines, "companies/register-%.csv")
    raw = rec.select("file_name", "line_no",
                     *[F.trim(field(src)).alias(dst) for dst, src in COMPANY_COLUMNS.items()])
    kept = raw.where((F.coalesce(F.length("company_number"), F.lit(0)) > 0) & _flag(nw_postcode(F.col("postcode"))))
    sic = F.filter(F.array("sic_1", "sic_2", "sic_3", "sic_4"), lambda x: x.isNotNull() & (x != ""))
    inc = F.try_to_date(F.col("incorporation_raw"), "d/M/yyyy")
    blank = F.coalesce(F.col("mort_charges_raw"), F.lit("")) == ""
    charges = F.when(blank, F.lit(0)).otherwise(F.col("mort_charges_raw").try_cast("int"))
    out = kept.select(
        "file_name", "line_no", "company_number", "company_name", "company_status", "company_category",
        inc.alias("incorporation_date"), "postcode", "post_town", "county", sic.alias("sic_codes"),
        F.get(sic, 0).alias("sic_primary"), "account_category", charges.alias("num_mort_charges"),
        (charges > 0).alias("has_charges"),
        F.floor(F.datediff(date_literal(as_of), inc) / 365).cast("int").alias("company_age_years"), "uri")
    return out.select(*(["file_name", "line_no"] if keep_position else []), *COMPANY_OUTPUT)


# ---------------------------------------------------------------- aircraft register CSV

AIRCRAFT_HEADERS = {
    "registration": ["Registration", "registration"],
    "aircraft_type": ["Type", "Aircraft Type", "aircraft_type", "type"],
    "manufacturer": ["Manufacturer", "manufacturer"],
    "year_raw": ["Year of Manufacture", "year_of_manufacture"],
    "registered_owner": ["Registered Owner", "registered_owner"],
    "status": ["Status", "status"],
    "base": ["Base", "base"],
}


def business_jets(lines: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Aircraft register rows of business-jet types (keyword in manufacturer
    and type), whatever header variant each file uses, with age and an
    old-jet flag."""
    rec = csv_records(lines, "aircraft/register-%.csv")
    raw = rec.select(*[F.trim(field(names)).alias(c) for c, names in AIRCRAFT_HEADERS.items()])
    text = F.upper(F.concat_ws(" ", F.coalesce("manufacturer", F.lit("")), F.coalesce("aircraft_type", F.lit(""))))
    match = reduce(lambda a, b: a | b, [text.contains(k) for k in JET_KEYWORDS])
    year = F.col("year_raw").try_cast("int")
    age = (F.lit(_year_of(as_of)) - year).cast("int")
    return raw.where(match).select(
        "registration", "aircraft_type", "manufacturer", year.alias("year_of_manufacture"), "registered_owner",
        "status", "base", age.alias("age_years"), _flag(age >= OLD_JET_YEARS).alias("is_old_jet"))


def _year_of(value) -> int:
    return value.year if hasattr(value, "year") else int(str(value)[:4])


# ---------------------------------------------------------------- flight states

def flight_states(payloads: DataFrame, box=FLIGHT_BOX, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per aircraft state inside the box (inclusive), slots read by position.

    ``extra_cols`` are further payload columns, or position: the state's place in its payload."""
    schema = T.StructType([T.StructField("time", L), T.StructField("states", T.ArrayType(T.ArrayType(S)))])
    rows = source_rows(payloads, "flight_states").select("payload_id", "ingest_date", "fetched_at",
                                                         F.from_json("body", schema).alias("b"))
    states = rows.select("payload_id", "ingest_date", "fetched_at", F.col("b.time").alias("snapshot_time"),
                         F.posexplode("b.states").alias("position", "s"))

    def num(i):
        return F.get(F.col("s"), i).try_cast("double")
    out = states.select(
        "payload_id", "snapshot_time", F.get(F.col("s"), 0).alias("icao24"),
        F.trim(F.get(F.col("s"), 1)).alias("callsign"), F.get(F.col("s"), 2).alias("origin_country"),
        num(5).alias("longitude"), num(6).alias("latitude"), num(7).alias("baro_altitude"),
        F.get(F.col("s"), 8).try_cast("boolean").alias("on_ground"), num(9).alias("velocity"),
        num(10).alias("true_track"), num(11).alias("vertical_rate"), num(13).alias("geo_altitude"), "ingest_date",
        *extra_cols)
    return out.where(_in_box(F.col("latitude"), F.col("longitude"), box))


# ---------------------------------------------------------------- birds

SIGHTING_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("speciesCode", S), T.StructField("comName", S), T.StructField("sciName", S),
    T.StructField("locName", S), T.StructField("obsDt", S), T.StructField("lat", D), T.StructField("lng", D),
    T.StructField("howMany", I), T.StructField("obsReviewed", B), T.StructField("obsValid", B)]))


def bird_sightings(payloads: DataFrame) -> DataFrame:
    """One row per sighting with renamed fields, default flags and the county
    of the request's region code."""
    rows = source_rows(payloads, "sightings", is_json_array).select(
        "payload_id", "ingest_date", "request", F.explode(F.from_json("body", SIGHTING_SCHEMA)).alias("o"))
    region = F.regexp_extract("request", r"obs/([^/?]+)", 1)
    counties = F.create_map(*[F.lit(x) for kv in REGION_COUNTIES.items() for x in kv])
    return rows.select(
        "payload_id", F.col("o.speciesCode").alias("species_code"), F.col("o.comName").alias("common_name"),
        F.col("o.sciName").alias("scientific_name"), F.col("o.locName").alias("location_name"),
        F.col("o.obsDt").alias("observation_date"), F.col("o.lat").alias("latitude"),
        F.col("o.lng").alias("longitude"), F.col("o.howMany").alias("how_many"),
        F.coalesce("o.obsReviewed", F.lit(False)).alias("is_reviewed"),
        F.coalesce("o.obsValid", F.lit(False)).alias("is_valid"),
        F.when(region != "", region).alias("region_code"),
        F.try_element_at(counties, region).alias("county"), "ingest_date")


OBSERVATION_SCHEMA = T.StructType([T.StructField("results", T.ArrayType(T.StructType([
    T.StructField("id", L), T.StructField("observed_on", S), T.StructField("place_guess", S),
    T.StructField("quality_grade", S),
    T.StructField("taxon", T.StructType([T.StructField("id", L), T.StructField("name", S),
                                         T.StructField("preferred_common_name", S)])),
    T.StructField("geojson", T.StructType([T.StructField("coordinates", T.ArrayType(D))])),
    T.StructField("photos", T.ArrayType(T.StructType([T.StructField("url", S), T.StructField("license_code", S),
                                                      T.StructField("attribution", S)])))])))])


def bird_observations(payloads: DataFrame) -> DataFrame:
    """One row per observation: taxon, coordinates, and the openly licensed
    photos (licence starting with lower-case 'cc') with medium-size URLs."""
    rows = source_rows(payloads, "observations").select(
        "payload_id", "ingest_date", F.explode(F.from_json("body", OBSERVATION_SCHEMA)["results"]).alias("r"))
    photos = F.coalesce(F.col("r.photos"), F.array())
    cc = F.transform(F.filter(photos, lambda p: p["license_code"].startswith("cc")),
                     lambda p: F.struct(F.replace(p["url"], F.lit("square"), F.lit("medium")).alias("url"),
                                        p["license_code"].alias("license"), p["attribution"].alias("attribution")))
    return rows.select(
        "payload_id", F.col("r.id").alias("inat_id"), F.col("r.observed_on").alias("observed_on"),
        F.col("r.place_guess").alias("place_guess"), F.col("r.quality_grade").alias("quality_grade"),
        F.col("r.taxon.id").alias("taxon_id"), F.col("r.taxon.name").alias("species_scientific"),
        F.col("r.taxon.preferred_common_name").alias("species_common"),
        F.get(F.col("r.geojson.coordinates"), 1).alias("latitude"),
        F.get(F.col("r.geojson.coordinates"), 0).alias("longitude"),
        F.size(photos).cast("int").alias("photos_count"), cc.alias("cc_photos"),
        F.size(cc).cast("int").alias("cc_photos_count"), "ingest_date")


_META_VALUE = T.StructType([T.StructField("value", S)])
PHOTO_SCHEMA = T.StructType([T.StructField("query", T.StructType([T.StructField("pages", T.MapType(S, T.StructType([
    T.StructField("title", S),
    T.StructField("imageinfo", T.ArrayType(T.StructType([
        T.StructField("url", S), T.StructField("thumburl", S), T.StructField("width", I),
        T.StructField("height", I), T.StructField("mime", S),
        T.StructField("extmetadata", T.StructType([T.StructField("LicenseShortName", _META_VALUE),
                                                   T.StructField("Artist", _META_VALUE),
                                                   T.StructField("ImageDescription", _META_VALUE)]))])))])))]))])
DESCRIPTION_CHARS = 500


def bird_photos(payloads: DataFrame) -> DataFrame:
    """One row per image-library page whose first image is openly licensed
    (licence containing 'cc' or 'public domain', any case)."""
    rows = source_rows(payloads, "photos").select(
        "payload_id", "ingest_date",
        F.explode(F.from_json("body", PHOTO_SCHEMA)["query"]["pages"]).alias("page_id", "page"))
    first = F.get(F.col("page.imageinfo"), 0)
    meta = first["extmetadata"]
    licence_test = F.lower(F.coalesce(meta["LicenseShortName"]["value"], F.lit("unknown")))
    title = F.col("page.title")
    species = F.regexp_replace(F.regexp_replace(title, r"^File:", ""), r"\.jpg$", "")
    kept = rows.where((F.size(F.col("page.imageinfo")) > 0)
                      & (licence_test.contains("cc") | licence_test.contains("public domain")))
    return kept.select(
        "payload_id", "page_id", species.alias("species_name"), title.alias("title"),
        first["url"].alias("url_original"), first["thumburl"].alias("url_thumbnail"),
        first["width"].alias("width"), first["height"].alias("height"), first["mime"].alias("mime_type"),
        meta["LicenseShortName"]["value"].alias("license"),
        F.coalesce(meta["Artist"]["value"], F.lit("unknown")).alias("artist"),
        F.substring(F.coalesce(meta["ImageDescription"]["value"], F.lit("")), 1, DESCRIPTION_CHARS)
        .alias("description"), "ingest_date")


# ---------------------------------------------------------------- protected sites

SITE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("name", S), ("designation", S), ("biome", S), ("landscape_type", S), ("habitat_category", S),
    ("managing_org", S), ("key_species", S), ("area_hectares", D), ("lat", D), ("lon", D), ("public_access", B)]])


def habitat_id(name: Column, keep_ampersand: bool = False) -> Column:
    """Lower-cased name with spaces as '_' and (unless kept) '&' as 'and'."""
    hid = F.replace(F.lower(name), F.lit(" "), F.lit("_"))
    return hid if keep_ampersand else F.replace(hid, F.lit("&"), F.lit("and"))


def protected_sites(payloads: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """The curated protected-site list, one row per landed site."""
    rows = source_rows(payloads, "sites").select(*extra_cols, F.from_json("body", SITE_SCHEMA).alias("s"))
    return rows.select(
        habitat_id(F.col("s.name")).alias("habitat_id"), F.col("s.name").alias("name"),
        F.upper("s.designation").alias("designation"), F.col("s.biome").alias("biome"),
        F.col("s.landscape_type").alias("landscape_type"), F.upper("s.habitat_category").alias("habitat_category"),
        F.col("s.managing_org").alias("managing_org"), F.col("s.key_species").alias("key_species"),
        F.col("s.area_hectares").alias("area_hectares"), F.col("s.lat").alias("lat"), F.col("s.lon").alias("lon"),
        F.col("s.public_access").alias("public_access"),
        _flag(_in_box(F.col("s.lat"), F.col("s.lon"), SITE_BOX)).alias("in_nw_box"), *extra_cols)


FEATURE_SCHEMA = T.StructType([T.StructField("features", T.ArrayType(T.StructType([T.StructField(
    "attributes", T.StructType([T.StructField("SSSI_NAME", S), T.StructField("STATUS", S),
                                T.StructField("HECTARES", D)]))])))])
SITE_UPSERT_COLUMNS = ["habitat_id", "name", "designation", "habitat_category", "status", "area_hectares", "biome",
                       "key_species", "lat", "lon"]


def site_features(payloads: DataFrame) -> DataFrame:
    """Non-blank national site features in landing order (ingest date, payload, position)."""
    rows = source_rows(payloads, "site_features").select(
        "payload_id", "ingest_date",
        F.posexplode(F.from_json("body", FEATURE_SCHEMA)["features"]).alias("pos", "f"))
    feats = rows.select(F.struct("ingest_date", "payload_id", "pos").alias("_order"),
                        F.col("f.attributes.SSSI_NAME").alias("feature_name"),
                        F.col("f.attributes.STATUS").alias("status"),
                        F.col("f.attributes.HECTARES").alias("hectares"))
    return feats.where(F.length(F.trim(F.coalesce("feature_name", F.lit("")))) > 0)


def upsert_site_features(sites: DataFrame, features: DataFrame) -> DataFrame:
    """Sites matched by case-insensitive name take the status and area of the
    last matching feature; features matching no site become new SSSI sites
    (first spelling as the name, last status and area)."""
    per_name = features.groupBy(F.lower("feature_name").alias("_lname")).agg(
        F.min_by("feature_name", "_order").alias("_first_name"),
        F.max_by(F.struct("status", "hectares"), "_order").alias("_last"))
    s = sites.select(*[c for c in sites.columns], F.lower("name").alias("_lname"))
    j = s.join(per_name, "_lname", "full")
    matched_site = F.col("habitat_id").isNotNull() | F.col("name").isNotNull()
    new_name = F.col("_first_name")
    return j.select(
        F.when(matched_site, F.col("habitat_id")).otherwise(habitat_id(new_name, keep_ampersand=True))
        .alias("habitat_id"),
        F.when(matched_site, F.col("name")).otherwise(new_name).alias("name"),
        F.when(matched_site, F.col("designation")).otherwise(F.lit("SSSI")).alias("designation"),
        F.when(matched_site, F.col("habitat_category")).otherwise(F.lit("MIXED")).alias("habitat_category"),
        F.col("_last.status").alias("status"),
        F.when(F.col("_first_name").isNotNull(), F.col("_last.hectares")).otherwise(F.col("area_hectares"))
        .alias("area_hectares"),
        "biome", "key_species", "lat", "lon", "landscape_type")


# ---------------------------------------------------------------- manifests of raw loads

def load_records(payloads: DataFrame) -> DataFrame:
    """(source, ingest_date, record_type) of every raw record the ingest jobs
    write, from all sources of the landed responses."""
    parts = [
        weather_grid(payloads).select(F.lit("weather").alias("source"), "ingest_date",
                                      F.lit("weather").alias("record_type")),
        wind_grid(payloads).select(F.lit("wind").alias("source"), "ingest_date", F.lit("wind").alias("record_type")),
        postcode_records(payloads).select(F.when(F.col("record_type") == "postcode", "postcodes")
                                          .otherwise("outcodes").alias("source"), "ingest_date", "record_type"),
        flight_states(payloads).select(F.lit("flight_states").alias("source"), "ingest_date",
                                       F.lit("flight_states").alias("record_type")),
        bird_sightings(payloads).select(F.lit("sightings").alias("source"), "ingest_date",
                                        F.lit("sightings").alias("record_type")),
        bird_observations(payloads).select(F.lit("observations").alias("source"), "ingest_date",
                                           F.lit("observations").alias("record_type")),
        bird_photos(payloads).select(F.lit("photos").alias("source"), "ingest_date",
                                     F.lit("photos").alias("record_type")),
        protected_sites(payloads, ("ingest_date",)).select(F.lit("sites").alias("source"), "ingest_date",
                                                           F.lit("sites").alias("record_type")),
        site_features(payloads).select(F.lit("site_features").alias("source"), F.col("_order.ingest_date")
                                       .alias("ingest_date"), F.lit("site_features").alias("record_type")),
    ]
    return reduce(DataFrame.unionByName, parts)


def load_manifests(payloads: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """One manifest per (source, ingest_date) load of the landed responses:
    records written, status and counts per record kind."""
    from strata.sources.envelope import manifest_id

    loads = payloads.select("source", "ingest_date").distinct()
    counts = (load_records(payloads).groupBy("source", "ingest_date", "record_type")
              .agg(F.count(F.lit(1)).alias("n"))
              .groupBy("source", "ingest_date")
              .agg(F.sum("n").cast("bigint").alias("_total"),
                   F.map_from_entries(F.collect_list(F.struct("record_type", "n"))).alias("_breakdown")))
    j = loads.join(counts, ["source", "ingest_date"], "left")
    total = F.coalesce("_total", F.lit(0).cast("bigint"))
    empty = F.create_map().cast(T.MapType(S, L))
    return j.select(
        manifest_id(F.col("source"), run_ts).alias("manifest_id"), "source", "ingest_date",
        total.alias("total_records"), F.when(total > 0, "OK").otherwise("EMPTY").alias("status"),
        F.lit("RDL").alias("layer"), F.coalesce("_breakdown", empty).alias("record_breakdown"))


# ---------------------------------------------------------------- jobs over landed tables

def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_payloads")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_lines")


def land_envelope(records: DataFrame, source: str, out: str | None = None, run_ts=DEFAULT_RUN_TS,
                  kind_col: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Append records as JSON text to the source's envelope (partitioned by
    ingest_date) and append the load manifest beside it.  Returns this load's
    envelope rows and the manifest, which is counted from these rows, so that
    the records are worked out once."""
    root = out or run_location(records.sparkSession, f"rdl_{source}")
    tagged = records.withColumn("record_type", kind_col) if kind_col is not None else records
    landed = append_run(to_envelope(tagged), f"{root}/data", partition_by=["ingest_date"])
    kind = None if kind_col is None else F.get_json_object("json", "$.record_type")
    manifest = run_manifest(landed, source, run_ts, kind)
    append(manifest, f"{root}/_manifests", fmt="json")
    return landed, manifest


def weather_grid_ingest_job(spark: SparkSession, folder: str, out: str | None = None,
                            run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Flatten weather responses, land them in the weather envelope with a
    manifest, and return the records as read back from the envelope."""
    from strata.sources.envelope import from_envelope

    records = weather_grid(_payloads(spark, folder))
    landed, _ = land_envelope(records, "weather", out, run_ts)
    schema = T.StructType([f for f in records.schema.fields if f.name != "ingest_date"])
    return from_envelope(landed, schema).select(*records.columns)


def wind_grid_ingest_job(spark: SparkSession, folder: str, out: str | None = None,
                         run_ts=DEFAULT_RUN_TS) -> DataFrame:
    from strata.sources.envelope import from_envelope

    records = wind_grid(_payloads(spark, folder))
    landed, _ = land_envelope(records, "wind", out, run_ts)
    schema = T.StructType([f for f in records.schema.fields if f.name != "ingest_date"])
    return from_envelope(landed, schema).select(*records.columns)


def postcodes_ingest_job(spark: SparkSession, folder: str, out: str | None = None,
                         run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Land postcode and outcode records in one envelope (tagged by
    record_type) with a manifest counting each kind."""
    records = postcode_records(_payloads(spark, folder))
    land_envelope(records, "postcodes", out, run_ts, kind_col=F.col("record_type"))
    return records.select(*POSTCODE_COLUMNS)


def airports_ingest_job(spark: SparkSession, folder: str, out: str | None = None,
                        run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Parse the airports CSV (all-text fields), land the GB airports in the
    airports envelope tagged 'airport', and return them."""
    apts = airports(_lines(spark, folder))
    tagged = apts.withColumn("ingest_date", date_literal(run_ts.date() if hasattr(run_ts, "date") else run_ts))
    land_envelope(tagged, "airports", out, run_ts, kind_col=F.lit("airport"))
    return apts


def runways_frequencies_query(spark, folder):
    return airport_records(_lines(spark, folder))


def nw_companies_query(spark, folder, as_of=DEFAULT_AS_OF):
    return nw_companies(_lines(spark, folder), as_of)


def business_jets_query(spark, folder, as_of=DEFAULT_AS_OF):
    return business_jets(_lines(spark, folder), as_of)


def flight_states_ingest_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append NW flight snapshots to the typed flight table and return them."""
    return append_run(flight_states(_payloads(spark, folder)), out or run_location(spark, "bronze_flight_states"))


def bird_sightings_query(spark, folder):
    return bird_sightings(_payloads(spark, folder))


def bird_observations_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append observations to the bronze table, the openly licensed photos
    stored as JSON text; return the rows with photos parsed back."""
    obs = bird_observations(_payloads(spark, folder))
    photo_type = obs.schema["cc_photos"].dataType
    target = out or run_location(spark, "bronze_observations")
    back = append_run(obs.withColumn("cc_photos", F.to_json("cc_photos")), target)
    return back.withColumn("cc_photos", F.from_json("cc_photos", photo_type)).select(*obs.columns)


def bird_photos_job(spark: SparkSession, folder: str, out: str | None = None, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Append the openly licensed photos to their bronze table with a manifest
    that counts photos and the species they cover; return this load's photos."""
    target = out or run_location(spark, "bronze_photos")
    photos = append_run(bird_photos(_payloads(spark, folder)), f"{target}/photos")
    manifest = run_manifest(photos, "photos", run_ts, extra={"species_covered": F.countDistinct("species_name")})
    append(manifest, f"{target}/_manifests", fmt="json")
    return photos


def protected_sites_query(spark, folder):
    return protected_sites(_payloads(spark, folder))


def site_features_upsert_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upsert the national site features into the curated sites and overwrite the curated table."""
    payloads = _payloads(spark, folder)
    merged = upsert_site_features(protected_sites(payloads), site_features(payloads))
    return publish(merged.select(*SITE_UPSERT_COLUMNS), "curated_sites", out)


def load_manifest_job(spark: SparkSession, folder: str, out: str | None = None, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Manifests of every (source, ingest_date) load, appended as JSON text."""
    manifests = load_manifests(_payloads(spark, folder), run_ts)
    target = out or run_location(spark, "load_manifests")
    manifests.write.mode("append").json(target)
    return manifests


def bird_feeds_ingest_job(spark: SparkSession, folder: str, out: str | None = None,
                          run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Land sightings, observations and photos into three bronze tables and
    write one manifest for the load (records per feed, species covered)."""
    payloads = _payloads(spark, folder)
    root = out or run_location(spark, "bronze_birds")
    sightings = bird_sightings(payloads)
    observations = bird_observations(payloads)
    photos = bird_photos(payloads)
    sightings = append_run(sightings, f"{root}/sightings")
    observations = append_run(observations.withColumn("cc_photos", F.to_json("cc_photos")), f"{root}/observations")
    photos = append_run(photos, f"{root}/photos")
    none = F.lit(None).cast(S).alias("species")
    written = (sightings.select(F.lit("sightings").alias("kind"), none)
               .unionByName(observations.select(F.lit("observations").alias("kind"), none))
               .unionByName(photos.select(F.lit("photos").alias("kind"), F.col("species_name").alias("species"))))
    manifest = run_manifest(written, "birds", run_ts, kind_col=F.col("kind"),
                            extra={"species_covered": F.countDistinct("species")})
    append(manifest, f"{root}/_manifests", fmt="json")
    return manifest


def private_jet_ingest_job(spark: SparkSession, folder: str, out: str | None = None,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Append the business-jet register and the NW flight snapshots to two
    typed bronze tables; return rows written per table."""
    root = out or run_location(spark, "bronze_private_jets")
    reg = append_run(business_jets(_lines(spark, folder), as_of), f"{root}/register").agg(
        F.count(F.lit(1)).alias("rows_written"))
    fl = append_run(flight_states(_payloads(spark, folder)), f"{root}/flights").agg(F.count(F.lit(1)).alias("rows_written"))
    return (reg.select(F.lit("aircraft_register").alias("table_name"), "rows_written")
            .unionByName(fl.select(F.lit("flight_states").alias("table_name"), "rows_written")))


def weather_grid_query(spark, folder):
    return weather_grid(_payloads(spark, folder))


def wind_grid_query(spark, folder):
    return wind_grid(_payloads(spark, folder))


def postcode_records_query(spark, folder):
    return postcode_records(_payloads(spark, folder)).select(*POSTCODE_COLUMNS)



# ---------------------------------------------------------------- reference SQL
# The same results stated in plain SQL (DuckDB dialect) over the landed tables
# registered as views under their names; the tests compare the jobs with them.

FLIGHT_STATES_SQL = """
WITH p AS (
  SELECT payload_id, ingest_date, TRY_CAST(body->>'$.time' AS BIGINT) AS snapshot_time,
         TRY_CAST(json_extract(body, '$.states') AS JSON[]) AS states
  FROM feed_payloads WHERE source = 'flight_states' AND json_valid(body)),
s AS (SELECT payload_id, ingest_date, snapshot_time, unnest(states) AS e FROM p),
t AS (
  SELECT payload_id, snapshot_time, e->>'$[0]' AS icao24, trim(e->>'$[1]') AS callsign,
         e->>'$[2]' AS origin_country, TRY_CAST(e->>'$[5]' AS DOUBLE) AS longitude,
         TRY_CAST(e->>'$[6]' AS DOUBLE) AS latitude, TRY_CAST(e->>'$[7]' AS DOUBLE) AS baro_altitude,
         TRY_CAST(e->>'$[8]' AS BOOLEAN) AS on_ground, TRY_CAST(e->>'$[9]' AS DOUBLE) AS velocity,
         TRY_CAST(e->>'$[10]' AS DOUBLE) AS true_track, TRY_CAST(e->>'$[11]' AS DOUBLE) AS vertical_rate,
         TRY_CAST(e->>'$[13]' AS DOUBLE) AS geo_altitude, ingest_date
  FROM s)
SELECT * FROM t WHERE latitude BETWEEN 52.5 AND 54.5 AND longitude BETWEEN -3.5 AND -1.5
"""

BIRD_SIGHTINGS_SQL = """
WITH p AS (
  SELECT payload_id, ingest_date, request, TRY_CAST(body AS JSON[]) AS items
  FROM feed_payloads WHERE source = 'sightings' AND json_valid(body) AND json_type(body) = 'ARRAY'),
s AS (SELECT payload_id, ingest_date, request, unnest(items) AS o FROM p),
r AS (SELECT *, nullif(regexp_extract(request, 'obs/([^/?]+)', 1), '') AS region_code FROM s)
SELECT payload_id, o->>'$.speciesCode' AS species_code, o->>'$.comName' AS common_name,
       o->>'$.sciName' AS scientific_name, o->>'$.locName' AS location_name, o->>'$.obsDt' AS observation_date,
       TRY_CAST(o->>'$.lat' AS DOUBLE) AS latitude, TRY_CAST(o->>'$.lng' AS DOUBLE) AS longitude,
       TRY_CAST(o->>'$.howMany' AS INTEGER) AS how_many,
       coalesce(TRY_CAST(o->>'$.obsReviewed' AS BOOLEAN), false) AS is_reviewed,
       coalesce(TRY_CAST(o->>'$.obsValid' AS BOOLEAN), false) AS is_valid, region_code,
       CASE region_code WHEN 'GB-ENG-LAN' THEN 'Lancashire' WHEN 'GB-ENG-CMA' THEN 'Cumbria'
            WHEN 'GB-ENG-GTM' THEN 'Greater Manchester' WHEN 'GB-ENG-MSY' THEN 'Merseyside'
            WHEN 'GB-ENG-CHE' THEN 'Cheshire' END AS county,
       ingest_date
FROM r
"""

BIRD_OBSERVATIONS_SQL = """
WITH p AS (
  SELECT payload_id, ingest_date, TRY_CAST(json_extract(body, '$.results') AS JSON[]) AS results
  FROM feed_payloads WHERE source = 'observations' AND json_valid(body) AND json_type(body) = 'OBJECT'),
r AS (SELECT payload_id, ingest_date, unnest(results) AS r FROM p),
o AS (
  SELECT payload_id, ingest_date, r,
         coalesce(TRY_CAST(json_extract(r, '$.photos') AS JSON[]), []) AS photos
  FROM r)
SELECT payload_id, TRY_CAST(r->>'$.id' AS BIGINT) AS inat_id, r->>'$.observed_on' AS observed_on,
       r->>'$.place_guess' AS place_guess, r->>'$.quality_grade' AS quality_grade,
       TRY_CAST(r->>'$.taxon.id' AS BIGINT) AS taxon_id, r->>'$.taxon.name' AS species_scientific,
       r->>'$.taxon.preferred_common_name' AS species_common,
       TRY_CAST(r->>'$.geojson.coordinates[1]' AS DOUBLE) AS latitude,
       TRY_CAST(r->>'$.geojson.coordinates[0]' AS DOUBLE) AS longitude,
       CAST(len(photos) AS INTEGER) AS photos_count,
       [{'url': replace(x->>'$.url', 'square', 'medium'), 'license': x->>'$.license_code',
         'attribution': x->>'$.attribution'}
        FOR x IN photos IF starts_with(x->>'$.license_code', 'cc')] AS cc_photos,
       CAST(len([x FOR x IN photos IF starts_with(x->>'$.license_code', 'cc')]) AS INTEGER) AS cc_photos_count,
       ingest_date
FROM o
"""

BIRD_PHOTOS_SQL = """
WITH p AS (
  SELECT payload_id, ingest_date, body, unnest(json_keys(body, '$.query.pages')) AS page_id
  FROM feed_payloads WHERE source = 'photos' AND json_valid(body) AND json_type(body) = 'OBJECT'),
g AS (
  SELECT payload_id, ingest_date, page_id, json_extract(body, '$.query.pages."' || page_id || '"') AS page FROM p),
f AS (
  SELECT *, json_extract(page, '$.imageinfo[0]') AS first_image,
         coalesce(json_array_length(page, '$.imageinfo'), 0) AS n_images
  FROM g)
SELECT payload_id, page_id,
       regexp_replace(regexp_replace(page->>'$.title', '^File:', ''), '\\.jpg$', '') AS species_name,
       page->>'$.title' AS title, first_image->>'$.url' AS url_original, first_image->>'$.thumburl' AS url_thumbnail,
       TRY_CAST(first_image->>'$.width' AS INTEGER) AS width, TRY_CAST(first_image->>'$.height' AS INTEGER) AS height,
       first_image->>'$.mime' AS mime_type, first_image->>'$.extmetadata.LicenseShortName.value' AS license,
       coalesce(first_image->>'$.extmetadata.Artist.value', 'unknown') AS artist,
       substr(coalesce(first_image->>'$.extmetadata.ImageDescription.value', ''), 1, 500) AS description,
       ingest_date
FROM f
WHERE n_images > 0
  AND (contains(lower(coalesce(first_image->>'$.extmetadata.LicenseShortName.value', 'unknown')), 'cc')
       OR contains(lower(coalesce(first_image->>'$.extmetadata.LicenseShortName.value', 'unknown')),
                   'public domain'))
"""

PROTECTED_SITES_SQL = """
SELECT replace(replace(lower(body->>'$.name'), ' ', '_'), '&', 'and') AS habitat_id, body->>'$.name' AS name,
       upper(body->>'$.designation') AS designation, body->>'$.biome' AS biome,
       body->>'$.landscape_type' AS landscape_type, upper(body->>'$.habitat_category') AS habitat_category,
       body->>'$.managing_org' AS managing_org, body->>'$.key_species' AS key_species,
       TRY_CAST(body->>'$.area_hectares' AS DOUBLE) AS area_hectares, TRY_CAST(body->>'$.lat' AS DOUBLE) AS lat,
       TRY_CAST(body->>'$.lon' AS DOUBLE) AS lon, TRY_CAST(body->>'$.public_access' AS BOOLEAN) AS public_access,
       coalesce(TRY_CAST(body->>'$.lat' AS DOUBLE) BETWEEN 53 AND 55.8
                AND TRY_CAST(body->>'$.lon' AS DOUBLE) BETWEEN -3.6 AND -1.8, false) AS in_nw_box
FROM feed_payloads WHERE source = 'sites' AND json_valid(body) AND json_type(body) = 'OBJECT'
"""

POSTCODE_RECORDS_SQL = """
WITH pc AS (
  SELECT * FROM feed_payloads
  WHERE source = 'postcodes' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.result') IS NOT NULL AND json_type(body, '$.result') <> 'NULL'),
oc AS (
  SELECT * FROM feed_payloads
  WHERE source = 'outcodes' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.result') IS NOT NULL AND json_type(body, '$.result') <> 'NULL')
SELECT payload_id, 'postcode' AS record_type, body->>'$.result.postcode' AS postcode,
       body->>'$.result.outcode' AS outcode, body->>'$.result.incode' AS incode, CAST(NULL AS VARCHAR) AS prefix,
       body->>'$.result.country' AS country, body->>'$.result.region' AS region,
       body->>'$.result.admin_district' AS admin_district, body->>'$.result.admin_county' AS admin_county,
       body->>'$.result.admin_ward' AS admin_ward, body->>'$.result.parish' AS parish,
       body->>'$.result.parliamentary_constituency' AS parliamentary_constituency, body->>'$.result.lsoa' AS lsoa,
       body->>'$.result.msoa' AS msoa, body->>'$.result.ccg' AS ccg, body->>'$.result.nuts' AS nuts,
       body->>'$.result.pfa' AS pfa, TRY_CAST(body->>'$.result.latitude' AS DOUBLE) AS latitude,
       TRY_CAST(body->>'$.result.longitude' AS DOUBLE) AS longitude,
       TRY_CAST(body->>'$.result.quality' AS INTEGER) AS quality,
       TRY_CAST(body->>'$.result.eastings' AS INTEGER) AS eastings,
       TRY_CAST(body->>'$.result.northings' AS INTEGER) AS northings,
       CAST(NULL AS VARCHAR[]) AS admin_district_list, CAST(NULL AS VARCHAR[]) AS admin_county_list,
       CAST(NULL AS VARCHAR[]) AS admin_ward_list, CAST(NULL AS VARCHAR[]) AS parish_list,
       CAST(NULL AS VARCHAR[]) AS constituency_list, CAST(NULL AS VARCHAR[]) AS country_list, ingest_date
FROM pc
UNION ALL
SELECT payload_id, 'outcode', NULL, body->>'$.outcode', NULL, body->>'$.prefix', NULL, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, TRY_CAST(body->>'$.result.latitude' AS DOUBLE),
       TRY_CAST(body->>'$.result.longitude' AS DOUBLE), NULL, NULL, NULL,
       TRY_CAST(json_extract(body, '$.result.admin_district') AS VARCHAR[]),
       TRY_CAST(json_extract(body, '$.result.admin_county') AS VARCHAR[]),
       TRY_CAST(json_extract(body, '$.result.admin_ward') AS VARCHAR[]),
       TRY_CAST(json_extract(body, '$.result.parish') AS VARCHAR[]),
       TRY_CAST(json_extract(body, '$.result.parliamentary_constituency') AS VARCHAR[]),
       TRY_CAST(json_extract(body, '$.result.country') AS VARCHAR[]), ingest_date
FROM oc
"""


def _csv_fields_sql(line: str) -> str:
    """SQL splitting one CSV line into its fields (double-quoted fields may hold
    commas and doubled quotes); an empty unquoted field is null."""
    return (f"""list_transform(regexp_extract_all({line}, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1), """
            """lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') """
            """ELSE nullif(x, '') END)""")


def _csv_table_sql(file_pattern: str) -> str:
    """Data lines of the files matching ``file_pattern`` with their file's
    trimmed header names (``hdr``) and their fields (``v``)."""
    return f"""
SELECT l.file_name, l.line_no, h.hdr, {_csv_fields_sql("l.line")} AS v
FROM csv_lines l
JOIN (SELECT file_name, list_transform({_csv_fields_sql("line")}, lambda x: trim(x)) AS hdr
      FROM csv_lines WHERE line_no = 1 AND file_name LIKE '{file_pattern}') h USING (file_name)
WHERE l.line_no > 1 AND l.file_name LIKE '{file_pattern}'"""


AIRPORT_LINES_SQL = f"""
WITH t AS ({_csv_table_sql("airports/airports.csv")}),
r AS (
  SELECT line_no, {", ".join(f"v[list_position(hdr, '{f}')] AS {f}" for f in AIRPORT_FIELDS)}
  FROM t),
g AS (
  SELECT *, TRY_CAST(latitude_deg AS DOUBLE) AS lat, TRY_CAST(longitude_deg AS DOUBLE) AS lon
  FROM r WHERE iso_country = 'GB')
SELECT line_no, id, ident, type, name,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN lat END AS latitude_deg,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN lon END AS longitude_deg,
       elevation_ft, continent, iso_country, iso_region, municipality, scheduled_service, gps_code, iata_code,
       local_code, home_link, keywords,
       coalesce(lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN 52.5 AND 55 AND lon BETWEEN -4 AND -1.5, false)
         AS in_nw_england,
       coalesce(ident IN ('EGCC', 'EGGP', 'EGNR', 'EGCB', 'EGNH', 'EGNC', 'EGNM', 'EGTC'), false) AS is_key_nw
FROM g
"""

AIRPORTS_SQL = f"""SELECT * EXCLUDE (line_no) FROM ({AIRPORT_LINES_SQL})"""

RUNWAY_LINES_SQL = f"""
SELECT line_no, {", ".join(f"v[list_position(hdr, '{f}')] AS {f}" for f in RUNWAY_FIELDS)}
FROM ({_csv_table_sql("airports/runways.csv")})
"""

# North-west companies (with their file and line) at the default as-of date 2026-06-30.
NW_COMPANY_LINES_SQL = f"""
WITH t AS ({_csv_table_sql("companies/register-%.csv")}),
r AS (
  SELECT file_name, line_no,
         {", ".join(f"trim(v[list_position(hdr, '{src}')]) AS {dst}" for dst, src in COMPANY_COLUMNS.items())}
  FROM t),
k AS (
  SELECT *, try_strptime(incorporation_raw, '%d/%m/%Y')::DATE AS inc,
         CASE WHEN coalesce(mort_charges_raw, '') = '' THEN 0 ELSE TRY_CAST(mort_charges_raw AS INTEGER) END
           AS charges,
         list_filter([sic_1, sic_2, sic_3, sic_4], lambda x: x IS NOT NULL AND x <> '') AS sic
  FROM r
  WHERE coalesce(length(company_number), 0) > 0
    AND coalesce(regexp_matches(upper(trim(postcode)),
                                '^(M|BL|OL|SK|WN|WA|L|CH|BB|PR|FY|LA|CA|CW)[0-9]'), false))
SELECT file_name, line_no, company_number, company_name, company_status, company_category,
       inc AS incorporation_date, postcode, post_town, county, sic AS sic_codes, sic[1] AS sic_primary,
       account_category, charges AS num_mort_charges, charges > 0 AS has_charges,
       CAST(floor((DATE '2026-06-30' - inc) / 365) AS INTEGER) AS company_age_years, uri
FROM k
"""

NW_COMPANIES_SQL = f"""SELECT * EXCLUDE (file_name, line_no) FROM ({NW_COMPANY_LINES_SQL})"""

TOP_SECTORS_SQL = f"""
SELECT sic_primary, count(*) AS company_count, avg(company_age_years) AS avg_age
FROM ({NW_COMPANIES_SQL}) GROUP BY sic_primary
ORDER BY company_count DESC, sic_primary ASC NULLS LAST LIMIT 20
"""


def _first_field_sql(names: list[str]) -> str:
    return "coalesce(" + ", ".join(f"v[list_position(hdr, '{n}')]" for n in names) + ")"


# Business jets at the default as-of date 2026-06-30.
BUSINESS_JETS_SQL = f"""
WITH r AS (
  SELECT {", ".join(f"trim({_first_field_sql(names)}) AS {c}" for c, names in AIRCRAFT_HEADERS.items())}
  FROM ({_csv_table_sql("aircraft/register-%.csv")})),
k AS (
  SELECT *, TRY_CAST(year_raw AS INTEGER) AS year_of_manufacture,
         upper(coalesce(manufacturer, '') || ' ' || coalesce(aircraft_type, '')) AS txt
  FROM r)
SELECT registration, aircraft_type, manufacturer, year_of_manufacture, registered_owner, status, base,
       2026 - year_of_manufacture AS age_years, coalesce(2026 - year_of_manufacture >= 15, false) AS is_old_jet
FROM k
WHERE {" OR ".join(f"contains(txt, '{kw}')" for kw in JET_KEYWORDS)}
"""

AIRPORT_RECORDS_SQL = f"""
SELECT 'runway' AS record_type, id, airport_ref, airport_ident, NULL AS ident, NULL AS name, length_ft, width_ft,
       surface, lighted, closed, le_ident, he_ident, NULL AS type, NULL AS description, NULL AS frequency_mhz,
       CAST(NULL AS DOUBLE) AS latitude_deg, CAST(NULL AS DOUBLE) AS longitude_deg, NULL AS iso_country,
       CAST(NULL AS BOOLEAN) AS in_nw_england, CAST(NULL AS BOOLEAN) AS is_key_nw
FROM ({RUNWAY_LINES_SQL})
UNION ALL
SELECT 'frequency', {", ".join(f"v[list_position(hdr, '{f}')]" for f in ["id", "airport_ref", "airport_ident"])},
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       {", ".join(f"v[list_position(hdr, '{f}')]" for f in ["type", "description", "frequency_mhz"])},
       NULL, NULL, NULL, NULL, NULL
FROM ({_csv_table_sql("airports/airport-frequencies.csv")})
UNION ALL
SELECT 'airport', id, NULL, NULL, ident, name, NULL, NULL, NULL, NULL, NULL, NULL, NULL, type, NULL, NULL,
       latitude_deg, longitude_deg, iso_country, in_nw_england, is_key_nw
FROM ({AIRPORTS_SQL})
"""

PRIVATE_JET_LOAD_SQL = f"""
SELECT 'aircraft_register' AS table_name, count(*) AS rows_written FROM ({BUSINESS_JETS_SQL})
UNION ALL
SELECT 'flight_states', count(*) FROM ({FLIGHT_STATES_SQL})
"""

SITE_FEATURES_MERGED_SQL = f"""
WITH p AS (
  SELECT payload_id, ingest_date, TRY_CAST(json_extract(body, '$.features') AS JSON[]) AS feats
  FROM feed_payloads WHERE source = 'site_features' AND json_valid(body) AND json_type(body) = 'OBJECT'),
f AS (
  SELECT payload_id, ingest_date, pos, feats[pos + 1]->>'$.attributes.SSSI_NAME' AS feature_name,
         feats[pos + 1]->>'$.attributes.STATUS' AS status,
         TRY_CAST(feats[pos + 1]->>'$.attributes.HECTARES' AS DOUBLE) AS hectares
  FROM (SELECT *, unnest(range(len(feats))) AS pos FROM p)),
k AS (SELECT * FROM f WHERE length(trim(coalesce(feature_name, ''))) > 0),
per AS (
  SELECT lower(feature_name) AS lname, arg_min(feature_name, (ingest_date, payload_id, pos)) AS first_name,
         arg_max_null(status, (ingest_date, payload_id, pos)) AS last_status,
         arg_max_null(hectares, (ingest_date, payload_id, pos)) AS last_hectares
  FROM k GROUP BY 1),
s AS (SELECT *, lower(name) AS lname FROM ({PROTECTED_SITES_SQL}))
SELECT CASE WHEN s.habitat_id IS NOT NULL OR s.name IS NOT NULL THEN s.habitat_id
            ELSE replace(lower(per.first_name), ' ', '_') END AS habitat_id,
       CASE WHEN s.habitat_id IS NOT NULL OR s.name IS NOT NULL THEN s.name ELSE per.first_name END AS name,
       CASE WHEN s.habitat_id IS NOT NULL OR s.name IS NOT NULL THEN s.designation ELSE 'SSSI' END AS designation,
       CASE WHEN s.habitat_id IS NOT NULL OR s.name IS NOT NULL THEN s.habitat_category ELSE 'MIXED' END
         AS habitat_category,
       per.last_status AS status,
       CASE WHEN per.first_name IS NOT NULL THEN per.last_hectares ELSE s.area_hectares END AS area_hectares,
       s.biome, s.key_species, s.lat, s.lon, s.landscape_type
FROM s FULL OUTER JOIN per ON s.lname = per.lname
"""

SITE_FEATURES_UPSERT_SQL = f"""SELECT * EXCLUDE (landscape_type) FROM ({SITE_FEATURES_MERGED_SQL})"""

def _weather_records_sql() -> str:
    return """SELECT ingest_date, unnest(range(CAST(coalesce(json_array_length(body, '$.hourly.time'), 0) AS BIGINT)))
FROM feed_payloads WHERE source = 'weather' AND json_valid(body)"""


def _wind_records_sql() -> str:
    return _weather_records_sql().replace("source = 'weather'", "source = 'wind'")


# Load manifests at the default run time 2026-06-30 06:00:00.
LOAD_MANIFEST_SQL = f"""
WITH rec AS (
  SELECT 'weather' AS source, ingest_date, 'weather' AS record_type FROM ({_weather_records_sql()})
  UNION ALL SELECT 'wind', ingest_date, 'wind' FROM ({_wind_records_sql()})
  UNION ALL SELECT CASE record_type WHEN 'postcode' THEN 'postcodes' ELSE 'outcodes' END, ingest_date, record_type
            FROM ({POSTCODE_RECORDS_SQL})
  UNION ALL SELECT 'flight_states', ingest_date, 'flight_states' FROM ({FLIGHT_STATES_SQL})
  UNION ALL SELECT 'sightings', ingest_date, 'sightings' FROM ({BIRD_SIGHTINGS_SQL})
  UNION ALL SELECT 'observations', ingest_date, 'observations' FROM ({BIRD_OBSERVATIONS_SQL})
  UNION ALL SELECT 'photos', ingest_date, 'photos' FROM ({BIRD_PHOTOS_SQL})
  UNION ALL SELECT 'sites', ingest_date, 'sites' FROM feed_payloads
            WHERE source = 'sites' AND json_valid(body) AND json_type(body) = 'OBJECT'
  UNION ALL SELECT 'site_features', ingest_date, 'site_features'
            FROM (SELECT ingest_date, unnest(TRY_CAST(json_extract(body, '$.features') AS JSON[])) AS f
                  FROM feed_payloads WHERE source = 'site_features' AND json_valid(body)
                                       AND json_type(body) = 'OBJECT')
            WHERE length(trim(coalesce(f->>'$.attributes.SSSI_NAME', ''))) > 0),
per AS (SELECT source, ingest_date, record_type, count(*) AS n FROM rec GROUP BY ALL),
tot AS (SELECT source, ingest_date, sum(n) AS total, map_from_entries(list((record_type, n))) AS breakdown
        FROM per GROUP BY ALL),
loads AS (SELECT DISTINCT source, ingest_date FROM feed_payloads)
SELECT upper(l.source) || '-20260630T060000Z' AS manifest_id, l.source, l.ingest_date,
       CAST(coalesce(t.total, 0) AS BIGINT) AS total_records,
       CASE WHEN coalesce(t.total, 0) > 0 THEN 'OK' ELSE 'EMPTY' END AS status, 'RDL' AS layer,
       coalesce(t.breakdown, MAP {{}}::MAP(VARCHAR, BIGINT)) AS record_breakdown
FROM loads l LEFT JOIN tot t ON t.source = l.source AND t.ingest_date = l.ingest_date
"""
