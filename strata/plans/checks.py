"""Declared data checks over the commerce and web tables, and the check runner.

Each check names a kind, a table and its arguments; the runner evaluates every
enabled check as a distributed aggregate and reports one row per check.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.operators import quality as Q
from strata.plans import commerce as C
from strata.settings import DEFAULT_RUN_TS
from strata.functions.dates import timestamp_ntz_literal
from strata.operators.versioning import latest_per_key
from strata.sources.sinks import append_run, ensure_checkpoint_dir, run_location
from strata.sources.tables import read_table

DEVICE_CATEGORIES = ["mobile", "desktop", "tablet"]


@dataclass(frozen=True)
class Check:
    name: str
    kind: str  # unique | not_null | accepted_values | accepted_range | relationships | date_gaps
    table: str
    columns: tuple[str, ...]
    arguments: dict = field(default_factory=dict)
    severity: str = "error"  # error | warning
    enabled: bool = True


DEFAULT_CHECKS = [
    Check("order_versions_unique", "unique", "conform_order_history",
          ("brand", "order_id", "ingest_date", "ingest_ts")),
    Check("order_id_not_null", "not_null", "conform_order_history", ("order_id",)),
    Check("customer_email_not_null", "not_null", "conform_customer_history", ("email",), severity="warning"),
    Check("device_category_accepted", "accepted_values", "web_sessions", ("device_category",),
          {"values": DEVICE_CATEGORIES}, severity="warning"),
    Check("product_margin_non_negative", "accepted_range", "dim_products", ("margin",), {"min_value": 0},
          severity="warning"),
    Check("order_customer_exists", "relationships", "fact_orders", ("customer_sk",),
          {"to": "dim_customers", "field": "customer_sk"}, severity="warning"),
    Check("order_dates_continuous", "date_gaps", "fact_orders", ("order_date",), {"by": ["brand"]},
          severity="warning"),
    Check("fact_order_sk_unique", "unique", "fact_orders", ("order_sk",)),
    Check("session_id_not_null", "not_null", "web_sessions", ("session_id",), enabled=False),
]


class CheckedTables:
    """Lazily built tables that checks can name.

    The order tables, read by several checks, are built once and checkpointed
    to the shared checkpoint folder, so each check reads them instead of
    re-parsing the landed history; the order fact builds on the checkpointed
    conformed orders.  Tables that a build has already written go into
    ``written`` by name and are read instead."""

    SHARED = ("conform_order_history", "fact_orders")

    def __init__(self, spark: SparkSession, folder: str, written: dict[str, DataFrame] | None = None):
        self.spark, self.folder = spark, folder
        self._cache: dict[str, DataFrame] = dict(written or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._build(name)
        return self._cache[name]

    def _raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def _build(self, name: str) -> DataFrame:
        builders = {
            "conform_order_history": lambda: C.canonical_orders(self._raw("order_history")),
            "conform_customer_history": lambda: C.canonical_customers(self._raw("customer_history")),
            "conform_product_history": lambda: C.canonical_products(self._raw("product_history")),
            "fact_orders": lambda: C.fact_rows(latest_per_key(self["conform_order_history"], ["brand", "order_id"],
                                                              C.newest_first())),
            "dim_customers": lambda: C.dim_customers(self._raw("customer_history")),
            "dim_products": lambda: C.dim_products(self._raw("product_history")),
        }
        if name not in builders:
            return self._raw(name)
        built = builders[name]()
        if name in self.SHARED:
            ensure_checkpoint_dir(self.spark)
            built = built.checkpoint(eager=True)
        return built


def failures(check: Check, tables: CheckedTables) -> DataFrame:
    """A one-row DataFrame holding the check's violation count."""
    df = tables[check.table]
    cols = list(check.columns)
    if check.kind == "unique":
        out = Q.duplicate_keys(df, cols).agg(F.count(F.lit(1)).alias("failures"))
    elif check.kind == "not_null":
        cond = F.lit(False)
        for c in cols:
            cond = cond | F.col(c).isNull()
        out = df.agg(F.count_if(cond).alias("failures"))
    elif check.kind == "accepted_values":
        out = Q.not_accepted_values(df, cols[0], check.arguments["values"]).agg(
            F.coalesce(F.sum("row_count"), F.lit(0)).alias("failures"))
    elif check.kind == "accepted_range":
        out = Q.below_minimum(df, cols[0], check.arguments["min_value"]).agg(F.count(F.lit(1)).alias("failures"))
    elif check.kind == "relationships":
        parent = tables[check.arguments["to"]]
        out = Q.orphans(df, cols[0], parent, check.arguments["field"]).agg(F.count(F.lit(1)).alias("failures"))
    elif check.kind == "date_gaps":
        out = Q.date_gaps(df, check.arguments.get("by", []), cols[0]).agg(F.count(F.lit(1)).alias("failures"))
    else:
        raise ValueError(f"unknown check kind {check.kind!r}")
    status = (F.when(F.col("failures") == 0, "pass")
               .when(F.lit(check.severity) == "error", "fail").otherwise("warn"))
    return out.select(F.lit(check.name).alias("check_name"), F.lit(check.kind).alias("kind"),
                      F.lit(check.severity).alias("severity"), F.col("failures").cast("bigint").alias("failures"),
                      status.alias("status"))


def run_checks(tables: CheckedTables, checks=DEFAULT_CHECKS) -> DataFrame:
    """One row per enabled check: name, kind, severity, failures, status."""
    results = [failures(c, tables) for c in checks if c.enabled]
    if not results:
        return tables.spark.createDataFrame([], "check_name string, kind string, severity string, "
                                                "failures bigint, status string")
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


# ---------------------------------------------------------------- default instances

def duplicate_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Order version keys (brand, order_id, ingest_date, ingest_ts) landed more than once."""
    orders = C.canonical_orders(read_table(spark, folder, "order_history"))
    return Q.duplicate_keys(orders, ["brand", "order_id", "ingest_date", "ingest_ts"])


NULL_KEY_COLUMNS = [
    ("conform_order_history", ("order_id", "customer_id", "order_timestamp")),
    ("conform_customer_history", ("customer_id", "email")),
    ("conform_product_history", ("product_id", "current_price")),
]


def null_keys(spark: SparkSession, folder: str, pairs=NULL_KEY_COLUMNS) -> DataFrame:
    """Null counts of the required key columns, after casts."""
    tables = CheckedTables(spark, folder)
    out = None
    for table, columns in pairs:
        part = Q.null_counts(tables[table], table, list(columns))
        out = part if out is None else out.unionByName(part)
    return out


def unknown_device_categories(spark: SparkSession, folder: str, allowed=DEVICE_CATEGORIES) -> DataFrame:
    return Q.not_accepted_values(read_table(spark, folder, "web_sessions"), "device_category", allowed)


def negative_margins(spark: SparkSession, folder: str, min_value=0) -> DataFrame:
    dim = C.dim_products(read_table(spark, folder, "product_history"))
    return Q.below_minimum(dim, "margin", min_value).select("product_sk", "brand", "margin")


def orphan_order_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders whose customer key has no row in the customer dimension."""
    fact = C.fact_orders(read_table(spark, folder, "order_history"))
    dim = C.dim_customers(read_table(spark, folder, "customer_history"))
    return Q.orphans(fact, "customer_sk", dim, "customer_sk").select("order_sk", "order_nk", "brand", "customer_sk")


def order_date_gaps(spark: SparkSession, folder: str) -> DataFrame:
    fact = C.fact_orders(read_table(spark, folder, "order_history"))
    return Q.date_gaps(fact, ["brand"], "order_date")


def session_date_coverage(spark: SparkSession, folder: str, min_days: int = 365) -> DataFrame:
    return Q.date_coverage(read_table(spark, folder, "web_sessions"), ["brand"], "date_nk", min_days)


def version_distribution(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Number of (brand, order_id) keys per version count, the ten highest counts."""
    orders = C.canonical_orders(read_table(spark, folder, "order_history"))
    per_key = orders.groupBy("brand", "order_id").agg(F.count(F.lit(1)).cast("int").alias("version_count"))
    return (per_key.groupBy("version_count").agg(F.count(F.lit(1)).alias("key_count"))
                   .orderBy(F.col("version_count").desc()).limit(top))


def history_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Latest ingest date, landed rows and current keys per entity and brand."""
    parts = [
        ("orders", C.canonical_orders(read_table(spark, folder, "order_history")), "order_id"),
        ("customers", C.canonical_customers(read_table(spark, folder, "customer_history")), "customer_id"),
        ("products", C.canonical_products(read_table(spark, folder, "product_history")), "product_id"),
    ]
    out = None
    for entity, df, key in parts:
        g = df.groupBy("brand").agg(
            F.max("ingest_date").alias("latest_ingest_date"),
            F.count(F.lit(1)).alias("total_rows"),
            (F.countDistinct(key) + F.max(F.col(key).isNull().cast("int"))).alias("current_rows"))
        g = g.select(F.lit(entity).alias("entity"), "brand", "latest_ingest_date", "total_rows",
                     F.col("current_rows").cast("bigint").alias("current_rows"))
        out = g if out is None else out.unionByName(g)
    return out


def run_checks_job(spark: SparkSession, folder: str, checks=DEFAULT_CHECKS, out: str | None = None,
                   run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Run the declared checks and append the results to the check-results table."""
    results = run_checks(CheckedTables(spark, folder), checks)
    target = out or run_location(spark, "check_results")
    written = append_run(results.withColumn("checked_at", timestamp_ntz_literal(run_ts)), target)
    return written.select(
        "check_name", "kind", "severity", "failures", "status")


# ---------------------------------------------------------------- reference SQL
# The default check instances stated in plain SQL (DuckDB dialect) over the
# landed tables registered as views; the tests compare the checks with them.

DUPLICATE_ORDER_VERSIONS_SQL = f"""
SELECT brand, order_id, ingest_date, ingest_ts, count(*) AS row_count
FROM ({C.CONFORMED_ORDERS_SQL})
GROUP BY brand, order_id, ingest_date, ingest_ts
HAVING count(*) > 1
"""

UNKNOWN_DEVICE_CATEGORIES_SQL = """
SELECT device_category AS bad_value, count(*) AS row_count
FROM web_sessions
WHERE device_category IS NOT NULL AND device_category NOT IN ('mobile', 'desktop', 'tablet')
GROUP BY device_category
"""

ORDER_DATE_GAPS_SQL = f"""
WITH f AS (SELECT brand, order_date FROM ({C.FACT_ORDERS_SQL}) WHERE order_date IS NOT NULL),
spans AS (SELECT brand, min(order_date) AS lo, max(order_date) AS hi FROM f GROUP BY brand),
days AS (SELECT brand, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM spans)
SELECT days.brand, days.d AS missing_date
FROM days
WHERE days.d > (SELECT lo FROM spans WHERE spans.brand = days.brand)
  AND days.d < (SELECT hi FROM spans WHERE spans.brand = days.brand)
  AND NOT EXISTS (SELECT 1 FROM f WHERE f.brand = days.brand AND f.order_date = days.d)
"""

SESSION_DATE_COVERAGE_SQL = """
SELECT brand, min(date_nk) AS first_date, max(date_nk) AS last_date, count(DISTINCT date_nk) AS distinct_dates,
       CAST(max(date_nk) - min(date_nk) + 1 AS INTEGER) AS span_days,
       max(date_nk) - min(date_nk) + 1 >= 365 AS meets_minimum
FROM web_sessions GROUP BY brand
"""

NULL_KEYS_SQL = f"""
SELECT 'conform_order_history' AS table_name, unnest(['order_id', 'customer_id', 'order_timestamp']) AS column_name,
       unnest([count(*) FILTER (WHERE order_id IS NULL), count(*) FILTER (WHERE customer_id IS NULL),
               count(*) FILTER (WHERE order_timestamp IS NULL)]) AS null_count, count(*) AS total_rows
FROM ({C.CONFORMED_ORDERS_SQL})
UNION ALL
SELECT 'conform_customer_history', unnest(['customer_id', 'email']),
       unnest([count(*) FILTER (WHERE customer_id IS NULL), count(*) FILTER (WHERE email IS NULL)]), count(*)
FROM ({C.CONFORMED_CUSTOMERS_SQL})
UNION ALL
SELECT 'conform_product_history', unnest(['product_id', 'current_price']),
       unnest([count(*) FILTER (WHERE product_id IS NULL), count(*) FILTER (WHERE current_price IS NULL)]), count(*)
FROM ({C.CONFORMED_PRODUCTS_SQL})
"""

# The default check run: one row per enabled check with its failure count.
RUN_CHECKS_SQL = f"""
WITH counts AS (
  SELECT 1 AS ord, 'order_versions_unique' AS check_name, 'unique' AS kind, 'error' AS severity,
         (SELECT count(*) FROM ({DUPLICATE_ORDER_VERSIONS_SQL})) AS failures
  UNION ALL
  SELECT 2, 'order_id_not_null', 'not_null', 'error',
         (SELECT count(*) FROM ({C.CONFORMED_ORDERS_SQL}) WHERE order_id IS NULL)
  UNION ALL
  SELECT 3, 'customer_email_not_null', 'not_null', 'warning',
         (SELECT count(*) FROM ({C.CONFORMED_CUSTOMERS_SQL}) WHERE email IS NULL)
  UNION ALL
  SELECT 4, 'device_category_accepted', 'accepted_values', 'warning',
         (SELECT coalesce(sum(row_count), 0) FROM ({UNKNOWN_DEVICE_CATEGORIES_SQL}))
  UNION ALL
  SELECT 5, 'product_margin_non_negative', 'accepted_range', 'warning',
         (SELECT count(*) FROM ({C.NEGATIVE_MARGINS_SQL}))
  UNION ALL
  SELECT 6, 'order_customer_exists', 'relationships', 'warning',
         (SELECT count(*) FROM ({C.ORPHAN_ORDER_CUSTOMERS_SQL}))
  UNION ALL
  SELECT 7, 'order_dates_continuous', 'date_gaps', 'warning', (SELECT count(*) FROM ({ORDER_DATE_GAPS_SQL}))
  UNION ALL
  SELECT 8, 'fact_order_sk_unique', 'unique', 'error',
         (SELECT count(*) FROM (SELECT order_sk FROM ({C.FACT_ORDERS_SQL}) GROUP BY order_sk HAVING count(*) > 1)))
SELECT check_name, kind, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'error' THEN 'fail' ELSE 'warn' END AS status
FROM counts
"""
