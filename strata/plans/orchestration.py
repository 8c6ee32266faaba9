"""Whole-warehouse runs and the catalog around them.

* ``register_tables`` / ``table_inventory`` expose each layer's tables by name
  in the session catalog and count their rows (absent tables count zero).
* ``preview_sql`` runs a user's SQL over the registered tables and returns a
  capped preview together with the full row count.
* ``export_tables`` writes listed tables, each with an optional row filter, to
  Parquet folders.
* ``warehouse_build`` and ``lakehouse_nightly_build`` run every layer in
  dependency order.  Each layer is written once and later layers read the
  written tables, so no upstream plan is recomputed per consumer and lineage
  stays short; each step leaves a manifest row (table, rows, location).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans import checks as CK
from strata.plans import commerce as C
from strata.plans import feeds as FD
from strata.plans import lakehouse as L
from strata.plans import marketing as M
from strata.settings import DEFAULT_RUN_TS
from strata.sources.sinks import publish, run_location, shared_root
from strata.sources.tables import path_exists, read_table, table_path

# The landed (raw) tables the warehouse and lakehouse runs read.
RAW_TABLES = ["order_history", "customer_history", "product_history", "web_sessions", "marketing_feed",
              "feed_payloads", "csv_lines", "transfer_events", "file_inventory", "ledger_blocks", "cloud_costs"]

# The marketing facts a warehouse run writes, by the source they come from.
MARKETING_FACTS = {"meta": "fact_meta_campaign_insights", "google": "fact_google_ads_performance",
                   "tiktok": "fact_tiktok_ad_insights", "email": "fact_email_engagement",
                   "influencer": "fact_influencer_performance", "web": "fact_web_sessions"}

# Curated and mart tables a warehouse run writes, by layer.
CURATED_TABLES = ["order_history_conformed", "customer_history_conformed", "product_history_conformed",
                  "fact_orders", "dim_customers", "dim_products", "dim_campaigns", *MARKETING_FACTS.values()]
MART_TABLES = ["daily_sales", "revenue_by_brand", "customer_segments", "product_performance",
               "marketing_spend_daily", "channel_performance", "campaign_performance", "marketing_roas",
               "funnel_metrics", "marketing_summary", "email_performance", "influencer_roi"]

INVENTORY_SCHEMA = T.StructType([T.StructField("layer", T.StringType(), False),
                                 T.StructField("table_name", T.StringType(), False),
                                 T.StructField("row_count", T.LongType(), False)])

MANIFEST_SCHEMA = T.StructType([T.StructField("step", T.IntegerType(), False),
                                T.StructField("layer", T.StringType(), False),
                                T.StructField("table_name", T.StringType(), False),
                                T.StructField("row_count", T.LongType(), False),
                                T.StructField("location", T.StringType(), False)])


@dataclass(frozen=True)
class TableSpec:
    """One table of a layer: its catalog name and the folder holding it."""
    layer: str
    name: str
    location: str


# ---------------------------------------------------------------- catalog

def register_tables(spark: SparkSession, specs: list[TableSpec]) -> list[TableSpec]:
    """Expose each present table under its name as a temporary view; absent
    tables are skipped.  Registering again replaces the view, so repeating a
    registration changes nothing.  Returns the specs that were registered."""
    present = []
    for spec in specs:
        if path_exists(spark, spec.location):
            spark.read.parquet(spec.location).createOrReplaceTempView(spec.name)
            present.append(spec)
    return present


def table_inventory(spark: SparkSession, specs: list[TableSpec]) -> DataFrame:
    """Register the tables and report each one's row count (0 when absent).

    The counts are one union of global aggregates: every table's count runs as
    a distributed aggregate in one job, and Parquet answers a bare count from
    footers without reading column data."""
    registered = {(s.layer, s.name) for s in register_tables(spark, specs)}
    parts = []
    seen = set()
    for spec in specs:
        key = (spec.layer, spec.name)
        if key in seen:
            continue
        seen.add(key)
        if key in registered:
            counted = spark.table(spec.name).agg(F.count(F.lit(1)).alias("row_count"))
        else:
            counted = spark.range(1).select(F.lit(0).cast("bigint").alias("row_count"))
        parts.append(counted.select(F.lit(spec.layer).alias("layer"), F.lit(spec.name).alias("table_name"),
                                    F.col("row_count").cast("bigint").alias("row_count")))
    if not parts:
        return spark.createDataFrame([], INVENTORY_SCHEMA)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def current_warehouse_root(spark: SparkSession) -> str:
    """Where the published warehouse lives: ``<shared folder>/strata/warehouse/current``."""
    return f"{shared_root(spark)}/strata/warehouse/current"


def warehouse_specs(spark: SparkSession, folder: str, root: str | None = None) -> list[TableSpec]:
    """The raw tables under ``folder`` and the curated and mart tables a
    warehouse run writes under ``root`` (the published warehouse by default)."""
    root = (root or current_warehouse_root(spark)).rstrip("/")
    return ([TableSpec("raw", t, table_path(folder, t)) for t in RAW_TABLES]
            + [TableSpec("curated", t, f"{root}/curated/{t}") for t in CURATED_TABLES]
            + [TableSpec("mart", t, f"{root}/mart/{t}") for t in MART_TABLES])


def preview_sql(spark: SparkSession, sql: str, max_rows: int = 500) -> tuple[DataFrame, DataFrame]:
    """Run ``sql`` over the registered tables.  Returns the preview (at most
    ``max_rows`` rows, the cap being the feature) and a one-row frame with the
    full row count of the result."""
    result = spark.sql(sql)
    return result.limit(max_rows), result.agg(F.count(F.lit(1)).alias("total_rows"))


# ---------------------------------------------------------------- export

@dataclass(frozen=True)
class ExportSpec:
    """Export ``table`` (a registered name) to ``<out>/<layer>/<table>``,
    keeping rows matching ``where`` (a SQL predicate) when given."""
    layer: str
    table: str
    where: str = ""


def export_tables(spark: SparkSession, specs: list[ExportSpec], out: str) -> DataFrame:
    """Write each listed table to its own Parquet folder and report, per
    table, the rows written and the location (counted from the written files)."""
    rows = []
    for spec in specs:
        df = spark.table(spec.table)
        if spec.where:
            df = df.where(F.expr(spec.where))
        target = f"{out.rstrip('/')}/{spec.layer}/{spec.table}"
        df.write.mode("overwrite").parquet(target)
        rows.append((spec.layer, spec.table, spec.where, target))
    report = spark.createDataFrame(rows, "layer string, table_name string, filter string, location string")
    counts = [spark.read.parquet(loc).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(loc).alias("location"), "row_count") for _, _, _, loc in rows]
    if not counts:
        return report.withColumn("row_count", F.lit(0).cast("bigint"))
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    return report.join(union, "location").select("layer", "table_name", "filter", "row_count", "location")


# ---------------------------------------------------------------- builds

class _Manifest:
    """Collects one row per written table, in build order."""

    def __init__(self):
        self.rows: list[tuple] = []

    def write(self, df: DataFrame, layer: str, name: str, root: str,
              partition_by: list[str] | None = None) -> DataFrame:
        target = f"{root}/{layer}/{name}"
        back = publish(df, name, target, partition_by=partition_by)
        self.rows.append((len(self.rows) + 1, layer, name, target))
        return back

    def frame(self, spark: SparkSession) -> DataFrame:
        if not self.rows:
            return spark.createDataFrame([], MANIFEST_SCHEMA)
        counts = [spark.read.parquet(loc).agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(step).alias("step"), F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                          F.col("row_count").cast("bigint").alias("row_count"), F.lit(loc).alias("location"))
                  for step, layer, name, loc in self.rows]
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        return out


def warehouse_build(spark: SparkSession, folder: str, root: str, run_ts=DEFAULT_RUN_TS,
                    exports: list[ExportSpec] | None = None) -> DataFrame:
    """Nightly rebuild of the commerce and marketing warehouse under ``root``:
    conformed histories, dimensions and facts (curated), the twelve marts,
    then the checks and the export.  Returns the manifest of written tables."""
    root = root.rstrip("/")
    m = _Manifest()
    raw = {t: read_table(spark, folder, t) for t in ["order_history", "customer_history", "product_history",
                                                      "web_sessions", "marketing_feed"]}
    # Curated layer: conformed histories, then dimensions and facts from their latest versions.
    histories = {entity: m.write(versions(raw[f"{entity}_history"]), "curated", f"{entity}_history_conformed", root, ["brand"])
                 for entity, versions in [("order", C.order_history_versions), ("customer", C.customer_history_versions),
                                          ("product", C.product_history_versions)]}
    latest = {entity: history.where("is_latest") for entity, history in histories.items()}
    fact = m.write(C.fact_rows(latest["order"], run_ts), "curated", "fact_orders", root, ["order_date"])
    customers = m.write(C.customer_rows(latest["customer"], run_ts), "curated", "dim_customers", root)
    products = m.write(C.product_rows(latest["product"], run_ts), "curated", "dim_products", root)
    facts = M.MarketingFacts(raw["marketing_feed"], raw["web_sessions"], run_ts)
    facts._dim = m.write(facts.dim, "curated", "dim_campaigns", root)
    for source, table in MARKETING_FACTS.items():
        facts.written[source] = m.write(getattr(facts, source)(), "curated", table, root)
    # Mart layer, from the written curated tables.
    m.write(C.daily_sales(fact), "mart", "daily_sales", root)
    m.write(C.revenue_by_brand(fact), "mart", "revenue_by_brand", root)
    m.write(C.customer_segments(customers), "mart", "customer_segments", root)
    m.write(C.product_performance(products), "mart", "product_performance", root)
    m.write(M.marketing_spend_daily(facts), "mart", "marketing_spend_daily", root)
    m.write(M.channel_performance(facts), "mart", "channel_performance", root)
    m.write(M.campaign_performance(facts), "mart", "campaign_performance", root)
    m.write(M.marketing_roas(facts), "mart", "marketing_roas", root)
    m.write(M.funnel_metrics(facts), "mart", "funnel_metrics", root)
    m.write(M.marketing_summary(facts), "mart", "marketing_summary", root)
    m.write(M.email_performance(facts.email()), "mart", "email_performance", root)
    m.write(M.influencer_roi(facts.influencer()), "mart", "influencer_roi", root)
    # Checks over the written and landed tables, then the export of the marts.
    written = {f"conform_{entity}_history": history for entity, history in histories.items()}
    written |= {"fact_orders": fact, "dim_customers": customers, "dim_products": products}
    m.write(CK.run_checks(CK.CheckedTables(spark, folder, written)), "audit", "check_results", root)
    register_tables(spark, [TableSpec(layer, name, loc) for _, layer, name, loc in m.rows])
    export_tables(spark, exports if exports is not None else [ExportSpec("mart", t) for t in MART_TABLES],
                  f"{root}/export")
    return m.frame(spark)


def lakehouse_nightly_build(spark: SparkSession, folder: str, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Nightly lakehouse run under ``root``: land every feed into its raw
    table, then build dimensions, facts and bridges from the landed tables in
    dependency order.  Returns the manifest of written tables."""
    root = root.rstrip("/")
    m = _Manifest()
    payloads = read_table(spark, folder, "feed_payloads")
    lines = read_table(spark, folder, "csv_lines")
    # Raw layer: each feed's records, landed once and read back.
    weather = m.write(FD.weather_grid(payloads), "raw", "weather", root)
    wind = m.write(FD.wind_grid(payloads), "raw", "wind", root)
    m.write(FD.postcode_records(payloads), "raw", "postcodes", root)
    m.write(FD.airports(lines), "raw", "airports", root)
    m.write(FD.runways(lines), "raw", "runways", root)
    m.write(FD.frequencies(lines), "raw", "frequencies", root)
    companies = m.write(FD.nw_companies(lines), "raw", "companies", root)
    m.write(FD.business_jets(lines), "raw", "private_jets", root)
    states = m.write(FD.flight_states(payloads), "raw", "flight_states", root)
    m.write(FD.bird_sightings(payloads), "raw", "bird_sightings", root)
    m.write(FD.bird_observations(payloads), "raw", "bird_observations", root)
    m.write(FD.bird_photos(payloads), "raw", "bird_photos", root)
    sites = m.write(FD.protected_sites(payloads), "raw", "protected_sites", root)
    m.write(FD.load_manifests(payloads, run_ts), "raw", "load_manifest", root)
    # Dimensions.
    m.write(L.dim_date(payloads), "curated", "dim_date", root)
    m.write(L.dim_weather_station(payloads), "curated", "dim_weather_station", root)
    m.write(L.dim_airport(lines), "curated", "dim_airport", root)
    locations = m.write(L.dim_location(payloads, run_ts.date()), "curated", "dim_location", root)
    m.write(L.dim_species(payloads), "curated", "dim_species", root)
    m.write(L.dim_habitat(payloads), "curated", "dim_habitat", root)
    m.write(L.dim_company_history(lines, run_ts.date()), "curated", "dim_company_history", root)
    m.write(FD.upsert_site_features(sites, FD.site_features(payloads)).select(*FD.SITE_UPSERT_COLUMNS),
            "curated", "curated_sites", root)
    # Facts from the landed records.
    m.write(L.fact_weather_observation(weather), "curated", "fact_weather_observation", root)
    m.write(L.fact_wind_measurement(wind), "curated", "fact_wind_measurement", root)
    m.write(L.fact_flight_movement(states), "curated", "fact_flight_movement", root)
    m.write(L.fact_company_filing(companies), "curated", "fact_company_filing", root)
    # Bridges.
    m.write(L.geography_hierarchy(locations), "curated", "geography_hierarchy", root)
    m.write(L.postcode_location_map(locations), "curated", "postcode_location_map", root)
    m.write(L.airport_nearest_postcode(lines, payloads), "curated", "airport_nearest_postcode", root)
    m.write(L.station_nearest_postcode(payloads), "curated", "station_nearest_postcode", root)
    m.write(L.species_habitat_map(payloads), "curated", "species_habitat_map", root)
    m.write(L.company_postcode_map(lines), "curated", "company_postcode_map", root)
    m.write(L.owner_company_match(lines), "curated", "owner_company_match", root)
    return m.frame(spark)


# ---------------------------------------------------------------- jobs over landed tables

def table_inventory_query(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the raw tables under ``folder`` and of the curated and mart
    tables of the current warehouse under the shared folder (0 until built)."""
    return table_inventory(spark, warehouse_specs(spark, folder))


def adhoc_sql_preview_query(spark: SparkSession, folder: str, max_rows: int = 500,
                            sql: str | None = None) -> DataFrame:
    """Register the raw tables and preview a query over them; each preview row
    carries the full row count of the query's result."""
    register_tables(spark, [TableSpec("raw", t, table_path(folder, t))
                            for t in ["order_history", "web_sessions", "feed_payloads"]])
    sql = sql or ("SELECT brand, source_system, ingest_date, COUNT(*) AS versions "
                  "FROM order_history GROUP BY brand, source_system, ingest_date")
    preview, total = preview_sql(spark, sql, max_rows)
    return preview.crossJoin(F.broadcast(total))


def export_tables_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the whole order history and the engaged web sessions to Parquet
    folders."""
    register_tables(spark, [TableSpec("raw", t, table_path(folder, t)) for t in ["order_history", "web_sessions"]])
    specs = [ExportSpec("raw", "order_history"),
             ExportSpec("raw", "web_sessions", "is_engaged_session")]
    return export_tables(spark, specs, out or run_location(spark, "export"))


def lakehouse_nightly_build_job(spark: SparkSession, folder: str, out: str | None = None,
                                run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return lakehouse_nightly_build(spark, folder, out or run_location(spark, "lakehouse"), run_ts)


def warehouse_build_job(spark: SparkSession, folder: str, out: str | None = None,
                        run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Rebuild the warehouse into a fresh run folder (pass
    ``out=current_warehouse_root(spark)`` to publish it as the current one)."""
    return warehouse_build(spark, folder, out or run_location(spark, "warehouse"), run_ts)


# ---------------------------------------------------------------- reference SQL
# The inventory of a session where no warehouse has been published yet: the
# landed tables' counts and zero for every curated and mart table.
TABLE_INVENTORY_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'raw' AS layer, '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES]
    + [f"SELECT 'curated', '{t}', 0" for t in CURATED_TABLES]
    + [f"SELECT 'mart', '{t}', 0" for t in MART_TABLES])
