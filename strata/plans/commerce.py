"""Commerce warehouse: brand histories to conformed versions, the order fact,
customer and product dimensions, type 2 histories and the sales marts.

Landed histories hold one row per received record version, its payload as
JSON text in the brand's export layout.  ``canonical_*`` maps every layout to
one typed schema (one scan, one JSON parse per row); the rest builds on that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.functions.dates import ingest_timestamp, parse_local_timestamp, timestamp_ntz_literal, weekday_sunday0
from strata.functions.keys import record_hash, surrogate_key
from strata.operators.versioning import latest_per_key, type2_history, version_history
from strata.plans.brands import brand_tier, layout_of_source
from strata.plans.commerce_layouts import (CUSTOMER_FIELDS, ORDER_FIELDS, PRODUCT_FIELDS, canonical_columns,
                                           parse_schema)
from strata.settings import DEFAULT_RUN_TS
from strata.sources.sinks import publish
from strata.sources.tables import read_table

ENVELOPE = ["brand", "source_system", "ingest_date"]


def _money(c: str):
    return F.trim(F.col(c)).try_cast("decimal(18,2)").alias(c)


def _canonical(history: DataFrame, fields: dict) -> DataFrame:
    """Envelope columns, ingest_ts and one raw-text column per canonical field."""
    parsed = history.select(*ENVELOPE, "ingest_time", layout_of_source().alias("_layout"),
                            F.from_json("payload", parse_schema(fields)).alias("_p"))
    return parsed.select(*ENVELOPE, ingest_timestamp("ingest_time").alias("ingest_ts"),
                         *canonical_columns(fields, F.col("_p"), F.col("_layout")))


def newest_first(hash_col: str = "record_hash"):
    """Version order of one key: newest landing first; ties by lowest hash."""
    return [F.col("ingest_date").desc_nulls_first(), F.col("ingest_ts").desc_nulls_first(), F.col(hash_col).asc()]


def oldest_first(hash_col: str = "record_hash"):
    return [F.col("ingest_date").asc(), F.col("ingest_ts").asc(), F.col(hash_col).asc()]


# ---------------------------------------------------------------- canonical rows

def canonical_orders(order_history: DataFrame) -> DataFrame:
    """One typed row per landed order version, with its record hash."""
    raw = _canonical(order_history, ORDER_FIELDS)
    raw = raw.withColumn("record_hash", record_hash(*ORDER_FIELDS.keys()))
    return raw.select(
        "order_id", "customer_id",
        parse_local_timestamp("order_timestamp").alias("order_timestamp"),
        _money("total_amount"), "status", "payment_method",
        _money("discount_amount"), _money("shipping_cost"),
        F.col("item_count").try_cast("int").alias("item_count"),
        "promo_code", "delivery_method", "fulfilment_centre",
        *ENVELOPE, "ingest_ts", "record_hash")


def _opt_in(layout, raw):
    lenient = raw.isin("true", "True", "1", "yes")
    strict = raw.isin("true", "1", "Y")
    return F.coalesce(F.when(layout == "C", lenient).otherwise(strict), F.lit(False))


def canonical_customers(customer_history: DataFrame) -> DataFrame:
    """One typed row per landed customer version, with its record hash."""
    raw = _canonical(customer_history, CUSTOMER_FIELDS)
    raw = raw.withColumn("record_hash", record_hash(*CUSTOMER_FIELDS.keys()))
    return raw.select(
        "customer_id", "email", "first_name", "last_name", "phone", "city", "country", "customer_segment",
        F.substring("registration_raw", 1, 10).try_cast("date").alias("registration_date"),
        "gender",
        _opt_in(layout_of_source(), F.col("opt_in_raw")).alias("is_marketing_opted_in"),
        *ENVELOPE, "ingest_ts", "record_hash")


def canonical_products(product_history: DataFrame) -> DataFrame:
    """One typed row per landed product version, with its record hash."""
    raw = _canonical(product_history, PRODUCT_FIELDS)
    raw = raw.withColumn("record_hash", record_hash(*PRODUCT_FIELDS.keys()))
    active = F.lower(F.col("is_active"))
    return raw.select(
        "product_id", "product_name", "colour", "category", "subcategory",
        _money("current_price"), _money("cost_price"), _money("rrp"),
        "material", "season",
        F.when(active.isin("true", "1"), True).when(active.isin("false", "0"), False).alias("is_active"),
        "stock_status", "created_at", "updated_at",
        *ENVELOPE, "ingest_ts", "record_hash")


# ---------------------------------------------------------------- histories

def order_history_versions(order_history: DataFrame) -> DataFrame:
    """Every landed order version with row_version (1 = latest), version_count
    and is_latest per (brand, order_id)."""
    return version_history(canonical_orders(order_history), ["brand", "order_id"], newest_first())


def customer_history_versions(customer_history: DataFrame) -> DataFrame:
    return version_history(canonical_customers(customer_history), ["brand", "customer_id"], newest_first())


def product_history_versions(product_history: DataFrame) -> DataFrame:
    return version_history(canonical_products(product_history), ["brand", "product_id"], newest_first())


def current_orders(order_history: DataFrame) -> DataFrame:
    """The latest version of each (brand, order_id)."""
    return latest_per_key(canonical_orders(order_history), ["brand", "order_id"], newest_first())


def current_customers(customer_history: DataFrame) -> DataFrame:
    return latest_per_key(canonical_customers(customer_history), ["brand", "customer_id"], newest_first())


def current_products(product_history: DataFrame) -> DataFrame:
    return latest_per_key(canonical_products(product_history), ["brand", "product_id"], newest_first())


# ---------------------------------------------------------------- fact and dimensions

def net_revenue():
    """An order's total without its discount."""
    return (F.col("total_amount") - F.coalesce("discount_amount", F.lit(0))).cast("decimal(18,2)")


def fact_rows(current: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Order fact rows from current order versions: keys, date parts, revenues."""
    order_date = F.to_date("order_timestamp")
    return current.select(
        surrogate_key("order_id", "brand").alias("order_sk"),
        F.col("order_id").alias("order_nk"),
        surrogate_key("customer_id", "brand").alias("customer_sk"),
        "order_timestamp",
        order_date.alias("order_date"),
        F.year(order_date).alias("order_year"),
        F.month(order_date).alias("order_month"),
        weekday_sunday0(order_date).alias("order_day_of_week"),
        "total_amount", "discount_amount", "shipping_cost",
        (F.col("total_amount") + F.col("shipping_cost")).cast("decimal(18,2)").alias("gross_revenue"),
        net_revenue().alias("net_revenue"),
        "status", "payment_method", "promo_code", "delivery_method", "fulfilment_centre", "item_count",
        "brand", "source_system", "ingest_date",
        timestamp_ntz_literal(run_ts).alias("dwh_created_at"))


def fact_orders(order_history: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Current version of every order with keys, date parts and revenues."""
    return fact_rows(current_orders(order_history), run_ts)


def dim_customers(customer_history: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """One customer per email across brands (email as landed; null emails form
    one group): latest registration, then latest ingest, then lowest hash;
    rows equal on all three (one payload landed for two brands) go to the
    lowest brand, then the lowest customer id, so reruns pick the same row."""
    return customer_rows(current_customers(customer_history), run_ts)


def customer_rows(current: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Customer dimension rows from current customer versions."""
    order = [F.col("registration_date").desc_nulls_first(), F.col("ingest_date").desc_nulls_first(),
             F.col("record_hash").asc(), F.col("brand").asc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    winners = latest_per_key(current, ["email"], order)
    return winners.select(
        surrogate_key("customer_id", "brand").alias("customer_sk"),
        F.col("customer_id").alias("customer_nk"),
        "email", "first_name", "last_name", "phone", "city", "country", "customer_segment",
        "registration_date", "gender", "is_marketing_opted_in", "brand", "source_system", "ingest_date",
        timestamp_ntz_literal(run_ts).alias("dwh_created_at"))


def dim_products(product_history: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Current product of every brand with discount and margin measures."""
    return product_rows(current_products(product_history), run_ts)


def product_rows(current: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Product dimension rows from current product versions."""
    price, cost, rrp = F.col("current_price"), F.col("cost_price"), F.col("rrp")
    discount = F.when(rrp > 0, F.round((F.lit(1) - price / rrp) * 100, 1)).otherwise(F.lit(0))
    margin_pct = F.when(price > 0, F.round((price - cost) / price * 100, 1)).otherwise(F.lit(0))
    return current.select(
        surrogate_key("product_id", "brand").alias("product_sk"),
        F.col("product_id").alias("product_nk"),
        "product_name", "colour", "category", "subcategory", "current_price", "cost_price", "rrp",
        discount.cast("decimal(10,1)").alias("discount_pct"),
        F.round(price - cost, 2).cast("decimal(18,2)").alias("margin"),
        margin_pct.cast("decimal(10,1)").alias("margin_pct"),
        "material", "season", "is_active", "stock_status", "brand", "source_system", "ingest_date",
        timestamp_ntz_literal(run_ts).alias("dwh_created_at"))


def customer_type2(customer_history: DataFrame) -> DataFrame:
    """Type 2 history per (brand, customer_id): one interval per run of unchanged content."""
    h = type2_history(canonical_customers(customer_history), ["brand", "customer_id"], oldest_first(),
                      "record_hash", "ingest_ts")
    return h.select("brand", "customer_id", "email", "first_name", "last_name", "phone", "city", "country",
                    "customer_segment", "registration_date", "gender", "is_marketing_opted_in", "record_hash",
                    "valid_from", "valid_to", "is_current")


def product_type2(product_history: DataFrame) -> DataFrame:
    """Type 2 price and attribute history per (brand, product_id)."""
    h = type2_history(canonical_products(product_history), ["brand", "product_id"], oldest_first(),
                      "record_hash", "ingest_ts")
    return h.select("brand", "product_id", "product_name", "category", "subcategory", "current_price",
                    "cost_price", "rrp", "is_active", "stock_status", "record_hash", "valid_from", "valid_to",
                    "is_current")


# ---------------------------------------------------------------- marts

def _dec(c, p=20, s=0):
    return (F.col(c) if isinstance(c, str) else c).cast(f"decimal({p},{s})")


def daily_sales(fact: DataFrame) -> DataFrame:
    """Orders, revenue, net revenue, average order, items and distinct
    customers per order date and brand."""
    g = fact.groupBy("order_date", "brand").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").alias("daily_revenue"),
        F.sum("net_revenue").alias("daily_net_revenue"),
        F.round(F.avg("total_amount"), 2).cast("decimal(18,2)").alias("avg_order_value"),
        F.sum("item_count").cast("bigint").alias("items_sold"),
        F.countDistinct("customer_sk").alias("unique_customers"))
    return g.select(
        "order_date", "brand", brand_tier().alias("brand_tier"),
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"),
        weekday_sunday0("order_date").alias("order_day_of_week"),
        "order_count", "daily_revenue", "daily_net_revenue", "avg_order_value", "items_sold", "unique_customers")


def revenue_by_brand(fact: DataFrame) -> DataFrame:
    """Revenue per ingest date and brand; the discount rate divides by revenue
    including shipping."""
    g = fact.groupBy("ingest_date", "brand").agg(
        F.countDistinct("order_nk").alias("total_orders"),
        F.countDistinct("customer_sk").alias("unique_customers"),
        F.sum("total_amount").alias("gross_revenue"),
        F.sum("net_revenue").alias("net_revenue"),
        F.sum("discount_amount").alias("total_discounts"),
        F.round(F.avg("total_amount"), 2).cast("decimal(18,2)").alias("avg_order_value"),
        F.sum("gross_revenue").alias("_gross_with_shipping"),
        F.sum("item_count").cast("bigint").alias("total_items_sold"))
    rate = F.round(F.try_divide(F.col("total_discounts") * 100,
                                F.when(F.col("_gross_with_shipping") != 0, F.col("_gross_with_shipping"))), 1)
    return g.select("ingest_date", "brand", brand_tier().alias("brand_tier"), "total_orders", "unique_customers",
                    "gross_revenue", "net_revenue", "total_discounts", "avg_order_value",
                    rate.cast("decimal(10,1)").alias("discount_rate_pct"), "total_items_sold")


def customer_segments(dim: DataFrame) -> DataFrame:
    keys = ["brand", "customer_segment", "gender", "country", "ingest_date"]
    g = dim.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count_if(F.col("is_marketing_opted_in")).alias("opted_in_count"),
        F.min("registration_date").alias("earliest_registration"),
        F.max("registration_date").alias("latest_registration"))
    rate = F.round(_dec("opted_in_count") * 100 / _dec("customer_count"), 1).cast("decimal(10,1)")
    return g.select("brand", brand_tier().alias("brand_tier"), "customer_segment", "gender", "country",
                    "customer_count", "opted_in_count", rate.alias("opt_in_rate_pct"),
                    "earliest_registration", "latest_registration", "ingest_date")


def product_performance(dim: DataFrame) -> DataFrame:
    keys = ["brand", "category", "subcategory", "stock_status", "ingest_date"]
    g = dim.groupBy(*keys).agg(
        F.countDistinct("product_nk").alias("sku_count"),
        F.round(F.avg("current_price"), 2).cast("decimal(18,2)").alias("avg_selling_price"),
        F.round(F.avg("rrp"), 2).cast("decimal(18,2)").alias("avg_rrp"),
        F.round(F.avg("margin_pct"), 1).cast("decimal(10,1)").alias("avg_margin_pct"),
        F.round(F.avg("discount_pct"), 1).cast("decimal(10,1)").alias("avg_discount_pct"),
        F.count_if(F.col("is_active") == F.lit(True)).alias("active_skus"),
        F.count_if(F.col("is_active") == F.lit(False)).alias("inactive_skus"))
    return g.select("brand", brand_tier().alias("brand_tier"), "category", "subcategory", "stock_status",
                    "sku_count", "avg_selling_price", "avg_rrp", "avg_margin_pct", "avg_discount_pct",
                    "active_skus", "inactive_skus", "ingest_date")


# ---------------------------------------------------------------- jobs over landed tables

def _history(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    return read_table(spark, folder, f"{entity}_history")


def conform_order_history_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Conform all order layouts; write the history partitioned by brand."""
    return publish(order_history_versions(_history(spark, folder, "order")), "order_history_conformed",
                   out, partition_by=["brand"])


def conform_customer_history_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return publish(customer_history_versions(_history(spark, folder, "customer")), "customer_history_conformed",
                   out, partition_by=["brand"])


def conform_product_history_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return publish(product_history_versions(_history(spark, folder, "product")), "product_history_conformed",
                   out, partition_by=["brand"])


def fact_orders_job(spark: SparkSession, folder: str, out: str | None = None, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Build the order fact and write it partitioned by order_date."""
    return publish(fact_orders(_history(spark, folder, "order"), run_ts), "fact_orders", out,
                   partition_by=["order_date"])


def dim_customers_job(spark: SparkSession, folder: str, out: str | None = None, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return publish(dim_customers(_history(spark, folder, "customer"), run_ts), "dim_customers", out)


def dim_products_query(spark: SparkSession, folder: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return dim_products(_history(spark, folder, "product"), run_ts)


def daily_sales_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Daily sales mart over current orders; overwrites the mart."""
    return publish(daily_sales(fact_orders(_history(spark, folder, "order"))), "daily_sales", out)


def daily_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    return daily_sales(fact_orders(_history(spark, folder, "order")))


def revenue_by_brand_query(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_brand(fact_orders(_history(spark, folder, "order")))


def customer_segments_query(spark: SparkSession, folder: str) -> DataFrame:
    return customer_segments(dim_customers(_history(spark, folder, "customer")))


def product_performance_query(spark: SparkSession, folder: str) -> DataFrame:
    return product_performance(dim_products(_history(spark, folder, "product")))


def customer_type2_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Type 2 customer table, written partitioned by brand."""
    return publish(customer_type2(_history(spark, folder, "customer")), "customer_scd2", out,
                   partition_by=["brand"])


def product_type2_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return publish(product_type2(_history(spark, folder, "product")), "product_scd2", out,
                   partition_by=["brand"])



# ---------------------------------------------------------------- reference SQL
# The same results stated in plain SQL (DuckDB dialect) over the landed tables
# registered as views under their names; the tests compare the jobs with them.

CONFORMED_ORDERS_SQL = """
WITH p AS (
  SELECT brand, source_system, ingest_date, ingest_time,
         CASE source_system WHEN 'native_commerce' THEN 'A' WHEN 'cloud_commerce' THEN 'B'
              WHEN 'storefront_saas' THEN 'C' WHEN 'open_source_commerce' THEN 'D'
              WHEN 'enterprise_commerce' THEN 'E' END AS layout,
         CASE WHEN json_valid(payload) THEN payload END AS j
  FROM order_history),
r AS (
  SELECT brand, source_system, ingest_date,
         CAST(replace(split_part(ingest_time, '+', 1), 'T', ' ') AS TIMESTAMP) AS ingest_ts,
         CASE layout WHEN 'A' THEN j->>'$.order_id' WHEN 'B' THEN j->>'$.order_no' WHEN 'C' THEN j->>'$.id'
              WHEN 'D' THEN j->>'$.increment_id' WHEN 'E' THEN j->>'$.order_number' END AS order_id,
         CASE layout WHEN 'B' THEN j->>'$.customer_no' WHEN 'E' THEN j->>'$.profile_id'
              ELSE j->>'$.customer_id' END AS customer_id,
         CASE layout WHEN 'A' THEN j->>'$.order_date' WHEN 'B' THEN j->>'$.creation_date'
              WHEN 'C' THEN j->>'$.created_at' WHEN 'D' THEN j->>'$.created_at'
              WHEN 'E' THEN j->>'$.submitted_date' END AS order_ts_raw,
         CASE layout WHEN 'A' THEN j->>'$.order_total' WHEN 'B' THEN j->>'$.order_total'
              WHEN 'C' THEN j->>'$.total_price' WHEN 'D' THEN j->>'$.grand_total'
              WHEN 'E' THEN j->>'$.price_total' END AS total_raw,
         CASE layout WHEN 'A' THEN j->>'$.order_status' WHEN 'B' THEN j->>'$.status'
              WHEN 'C' THEN j->>'$.financial_status' WHEN 'D' THEN j->>'$.status'
              WHEN 'E' THEN j->>'$.state' END AS status,
         CASE layout WHEN 'A' THEN j->>'$.payment_method' WHEN 'B' THEN j->>'$.payment_instrument'
              WHEN 'C' THEN j->>'$.gateway' WHEN 'D' THEN j->>'$.payment_method'
              WHEN 'E' THEN j->>'$.payment_type' END AS payment_method,
         j->>'$.discount_amount' AS discount_raw,
         j->>'$.shipping_cost' AS shipping_raw,
         j->>'$.item_count' AS items_raw,
         CASE layout WHEN 'A' THEN j->>'$.promo_code' WHEN 'B' THEN j->>'$.coupon_code'
              WHEN 'C' THEN j->>'$.discount_codes' WHEN 'D' THEN j->>'$.coupon_code'
              WHEN 'E' THEN j->>'$.promotion_code' END AS promo_code,
         CASE layout WHEN 'A' THEN j->>'$.delivery_method' WHEN 'B' THEN j->>'$.shipment_method_id'
              WHEN 'C' THEN j->>'$.fulfillment_status' WHEN 'D' THEN j->>'$.shipping_method'
              WHEN 'E' THEN j->>'$.shipping_method' END AS delivery_method,
         CASE layout WHEN 'A' THEN j->>'$.warehouse_id' WHEN 'B' THEN j->>'$.site_id'
              WHEN 'C' THEN j->>'$.source_name' WHEN 'D' THEN j->>'$.store_id'
              WHEN 'E' THEN j->>'$.site_code' END AS fulfilment_centre
  FROM p),
h AS (
  SELECT *, md5(coalesce(order_id, '') || '|' || coalesce(customer_id, '') || '|' || coalesce(order_ts_raw, '')
                || '|' || coalesce(total_raw, '') || '|' || coalesce(status, '') || '|'
                || coalesce(payment_method, '') || '|' || coalesce(discount_raw, '') || '|'
                || coalesce(shipping_raw, '') || '|' || coalesce(items_raw, '') || '|' || coalesce(promo_code, '')
                || '|' || coalesce(delivery_method, '') || '|' || coalesce(fulfilment_centre, '')) AS record_hash
  FROM r)
SELECT order_id, customer_id, TRY_CAST(order_ts_raw AS TIMESTAMP) AS order_timestamp,
       TRY_CAST(trim(total_raw) AS DECIMAL(18, 2)) AS total_amount, status, payment_method,
       TRY_CAST(trim(discount_raw) AS DECIMAL(18, 2)) AS discount_amount,
       TRY_CAST(trim(shipping_raw) AS DECIMAL(18, 2)) AS shipping_cost,
       TRY_CAST(items_raw AS INTEGER) AS item_count, promo_code, delivery_method, fulfilment_centre,
       brand, source_system, ingest_date, ingest_ts, record_hash,
       CAST(row_number() OVER w AS INTEGER) AS row_version,
       CAST(count(*) OVER (PARTITION BY brand, order_id) AS INTEGER) AS version_count,
       row_number() OVER w = 1 AS is_latest
FROM h
WINDOW w AS (PARTITION BY brand, order_id
             ORDER BY ingest_date DESC NULLS FIRST, ingest_ts DESC NULLS FIRST, record_hash ASC)
"""

# Order fact at the default run time 2026-06-30 06:00:00.
FACT_ORDERS_SQL = f"""
SELECT md5(order_id || '|' || brand) AS order_sk, order_id AS order_nk,
       md5(customer_id || '|' || brand) AS customer_sk, order_timestamp,
       CAST(order_timestamp AS DATE) AS order_date,
       CAST(year(order_timestamp) AS INTEGER) AS order_year, CAST(month(order_timestamp) AS INTEGER) AS order_month,
       CAST(dayofweek(order_timestamp) AS INTEGER) AS order_day_of_week,
       total_amount, discount_amount, shipping_cost,
       CAST(total_amount + shipping_cost AS DECIMAL(18, 2)) AS gross_revenue,
       CAST(total_amount - coalesce(discount_amount, 0) AS DECIMAL(18, 2)) AS net_revenue,
       status, payment_method, promo_code, delivery_method, fulfilment_centre, item_count,
       brand, source_system, ingest_date, TIMESTAMP '2026-06-30 06:00:00' AS dwh_created_at
FROM ({CONFORMED_ORDERS_SQL}) WHERE is_latest
"""

BRAND_TIER_SQL = """CASE brand WHEN 'Velmora' THEN 'Value' WHEN 'Velmora Man' THEN 'Value'
     WHEN 'Quillette' THEN 'Value' WHEN 'Marrowby' THEN 'Mid' WHEN 'Ashcombe' THEN 'Premium'
     WHEN 'Tidewell' THEN 'Premium' WHEN 'Brackenhurst' THEN 'Mid' END"""

# Mean order total rounded half-up to cents on exact values (DuckDB's avg of
# a decimal is a double): integer cents, then rounded integer division.
AVG_TOTAL_HALF_UP_SQL = """CAST(sign(sum(total_amount))
            * ((2 * abs(CAST(sum(total_amount) * 100 AS HUGEINT)) + count(total_amount))
               // (2 * count(total_amount))) / 100.0 AS DECIMAL(18, 2))"""

DAILY_SALES_SQL = f"""
SELECT order_date, brand, {BRAND_TIER_SQL} AS brand_tier,
       CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(dayofweek(order_date) AS INTEGER) AS order_day_of_week,
       count(*) AS order_count, sum(total_amount) AS daily_revenue, sum(net_revenue) AS daily_net_revenue,
       {AVG_TOTAL_HALF_UP_SQL} AS avg_order_value,
       CAST(sum(item_count) AS BIGINT) AS items_sold, count(DISTINCT customer_sk) AS unique_customers
FROM ({FACT_ORDERS_SQL})
GROUP BY order_date, brand
"""

REVENUE_BY_BRAND_SQL = f"""
SELECT ingest_date, brand, {BRAND_TIER_SQL} AS brand_tier,
       count(DISTINCT order_nk) AS total_orders, count(DISTINCT customer_sk) AS unique_customers,
       sum(total_amount) AS gross_revenue, sum(net_revenue) AS net_revenue,
       sum(discount_amount) AS total_discounts,
       {AVG_TOTAL_HALF_UP_SQL} AS avg_order_value,
       CAST(sign(sum(discount_amount)) * sign(sum(gross_revenue))
            * ((2 * abs(CAST(sum(discount_amount) * 100 AS HUGEINT)) * 1000
                + abs(CAST(sum(gross_revenue) * 100 AS HUGEINT)))
               // (2 * abs(nullif(CAST(sum(gross_revenue) * 100 AS HUGEINT), 0)))) / 10.0 AS DECIMAL(10, 1))
         AS discount_rate_pct,
       CAST(sum(item_count) AS BIGINT) AS total_items_sold
FROM ({FACT_ORDERS_SQL})
GROUP BY ingest_date, brand
"""

CONFORMED_CUSTOMERS_SQL = """
WITH p AS (
  SELECT brand, source_system, ingest_date, ingest_time,
         CASE source_system WHEN 'native_commerce' THEN 'A' WHEN 'cloud_commerce' THEN 'B'
              WHEN 'storefront_saas' THEN 'C' WHEN 'open_source_commerce' THEN 'D'
              WHEN 'enterprise_commerce' THEN 'E' END AS layout,
         CASE WHEN json_valid(payload) THEN payload END AS j
  FROM customer_history),
r AS (
  SELECT brand, source_system, ingest_date, layout,
         CAST(replace(split_part(ingest_time, '+', 1), 'T', ' ') AS TIMESTAMP) AS ingest_ts,
         CASE layout WHEN 'A' THEN j->>'$.customer_id' WHEN 'B' THEN j->>'$.customer_no' WHEN 'C' THEN j->>'$.id'
              WHEN 'D' THEN j->>'$.entity_id' WHEN 'E' THEN j->>'$.profile_id' END AS customer_id,
         CASE layout WHEN 'E' THEN j->>'$.email_address' ELSE j->>'$.email' END AS email,
         CASE layout WHEN 'D' THEN j->>'$.firstname' ELSE j->>'$.first_name' END AS first_name,
         CASE layout WHEN 'D' THEN j->>'$.lastname' ELSE j->>'$.last_name' END AS last_name,
         CASE layout WHEN 'A' THEN j->>'$.phone' WHEN 'B' THEN j->>'$.phone_home' WHEN 'C' THEN j->>'$.phone'
              WHEN 'D' THEN j->>'$.telephone' WHEN 'E' THEN j->>'$.phone_number' END AS phone,
         j->>'$.city' AS city,
         CASE layout WHEN 'B' THEN j->>'$.country_code' WHEN 'D' THEN j->>'$.country_id'
              ELSE j->>'$.country' END AS country,
         CASE layout WHEN 'A' THEN j->>'$.segment' WHEN 'B' THEN j->>'$.customer_group' WHEN 'C' THEN j->>'$.tags'
              WHEN 'D' THEN j->>'$.group_id' WHEN 'E' THEN j->>'$.customer_segment' END AS customer_segment,
         CASE layout WHEN 'A' THEN j->>'$.signup_date' WHEN 'B' THEN j->>'$.creation_date'
              WHEN 'C' THEN j->>'$.created_at' WHEN 'D' THEN j->>'$.created_at'
              WHEN 'E' THEN j->>'$.registration_date' END AS registration_raw,
         CASE layout WHEN 'C' THEN NULL ELSE j->>'$.gender' END AS gender,
         CASE layout WHEN 'A' THEN j->>'$.is_subscribed' WHEN 'B' THEN j->>'$.email_opt_in'
              WHEN 'C' THEN j->>'$.accepts_marketing' WHEN 'D' THEN j->>'$.is_subscribed'
              WHEN 'E' THEN j->>'$.receive_email' END AS opt_in_raw
  FROM p),
h AS (
  SELECT *, md5(coalesce(customer_id, '') || '|' || coalesce(email, '') || '|' || coalesce(first_name, '') || '|'
                || coalesce(last_name, '') || '|' || coalesce(phone, '') || '|' || coalesce(city, '') || '|'
                || coalesce(country, '') || '|' || coalesce(customer_segment, '') || '|'
                || coalesce(registration_raw, '') || '|' || coalesce(gender, '') || '|'
                || coalesce(opt_in_raw, '')) AS record_hash
  FROM r)
SELECT customer_id, email, first_name, last_name, phone, city, country, customer_segment,
       TRY_CAST(substr(registration_raw, 1, 10) AS DATE) AS registration_date, gender,
       coalesce(CASE layout WHEN 'C' THEN opt_in_raw IN ('true', 'True', '1', 'yes')
                            ELSE opt_in_raw IN ('true', '1', 'Y') END, false) AS is_marketing_opted_in,
       brand, source_system, ingest_date, ingest_ts, record_hash,
       CAST(row_number() OVER w AS INTEGER) AS row_version,
       CAST(count(*) OVER (PARTITION BY brand, customer_id) AS INTEGER) AS version_count,
       row_number() OVER w = 1 AS is_latest
FROM h
WINDOW w AS (PARTITION BY brand, customer_id
             ORDER BY ingest_date DESC NULLS FIRST, ingest_ts DESC NULLS FIRST, record_hash ASC)
"""

# Customer dimension at the default run time 2026-06-30 06:00:00.
DIM_CUSTOMERS_SQL = f"""
SELECT md5(customer_id || '|' || brand) AS customer_sk, customer_id AS customer_nk, email, first_name, last_name,
       phone, city, country, customer_segment, registration_date, gender, is_marketing_opted_in, brand,
       source_system, ingest_date, TIMESTAMP '2026-06-30 06:00:00' AS dwh_created_at
FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY registration_date DESC NULLS FIRST,
                                   ingest_date DESC NULLS FIRST, record_hash ASC, brand ASC NULLS LAST,
                                   customer_id ASC NULLS LAST) AS rn
      FROM ({CONFORMED_CUSTOMERS_SQL}) WHERE is_latest)
WHERE rn = 1
"""

ORPHAN_ORDER_CUSTOMERS_SQL = f"""
SELECT f.order_sk, f.order_nk, f.brand, f.customer_sk
FROM ({FACT_ORDERS_SQL}) f
WHERE f.customer_sk IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({DIM_CUSTOMERS_SQL}) d WHERE d.customer_sk = f.customer_sk)
"""


def _half_up_sql(num: str, den: str, places: int, precision: int = 18) -> str:
    """SQL for round(num / den, places), half away from zero, on exact integers;
    null when den is null or zero."""
    scale = 10 ** places
    return (f"CAST(sign({num}) * sign({den}) * ((2 * abs({num}) * {scale} + abs({den}))"
            f" // (2 * abs(nullif({den}, 0)))) / {scale}.0 AS DECIMAL({precision}, {places}))")


def _avg_half_up_sql(col: str, col_scale: int, places: int, precision: int = 18) -> str:
    units = f"CAST(sum({col}) * {10 ** col_scale} AS HUGEINT)"
    return _half_up_sql(units, f"count({col}) * {10 ** col_scale}", places, precision)


CONFORMED_PRODUCTS_SQL = """
WITH p AS (
  SELECT brand, source_system, ingest_date, ingest_time,
         CASE source_system WHEN 'native_commerce' THEN 'A' WHEN 'cloud_commerce' THEN 'B'
              WHEN 'storefront_saas' THEN 'C' WHEN 'open_source_commerce' THEN 'D'
              WHEN 'enterprise_commerce' THEN 'E' END AS layout,
         CASE WHEN json_valid(payload) THEN payload END AS j
  FROM product_history),
r AS (
  SELECT brand, source_system, ingest_date,
         CAST(replace(split_part(ingest_time, '+', 1), 'T', ' ') AS TIMESTAMP) AS ingest_ts,
         CASE layout WHEN 'A' THEN j->>'$.sku' WHEN 'B' THEN j->>'$.product_id' WHEN 'C' THEN j->>'$.variant_id'
              WHEN 'D' THEN j->>'$.entity_id' WHEN 'E' THEN j->>'$.item_id' END AS product_id,
         CASE layout WHEN 'A' THEN j->>'$.product_name' WHEN 'B' THEN j->>'$.display_name' WHEN 'C' THEN j->>'$.title'
              WHEN 'D' THEN j->>'$.name' WHEN 'E' THEN j->>'$.display_name' END AS product_name,
         CASE layout WHEN 'A' THEN j->>'$.colour' WHEN 'B' THEN j->>'$.c_color' WHEN 'C' THEN j->>'$.option1'
              WHEN 'D' THEN j->>'$.color_attribute' WHEN 'E' THEN j->>'$.colour_code' END AS colour,
         CASE layout WHEN 'A' THEN j->>'$.department' WHEN 'B' THEN j->>'$.primary_category_id'
              WHEN 'C' THEN j->>'$.product_type' WHEN 'D' THEN j->>'$.category_name'
              WHEN 'E' THEN j->>'$.category_code' END AS category,
         CASE layout WHEN 'A' THEN j->>'$.product_type' WHEN 'B' THEN j->>'$.classification_category'
              WHEN 'C' THEN j->>'$.tags' WHEN 'D' THEN j->>'$.subcategory_name'
              WHEN 'E' THEN j->>'$.sub_category_code' END AS subcategory,
         CASE layout WHEN 'A' THEN j->>'$.selling_price' WHEN 'B' THEN j->>'$.price_book_price'
              WHEN 'C' THEN j->>'$.price' WHEN 'D' THEN j->>'$.price' WHEN 'E' THEN j->>'$.list_price' END AS price_raw,
         CASE layout WHEN 'A' THEN j->>'$.cost_price' WHEN 'B' THEN j->>'$.c_cost' WHEN 'C' THEN j->>'$.cost'
              WHEN 'D' THEN j->>'$.cost' WHEN 'E' THEN j->>'$.unit_cost' END AS cost_raw,
         j->>'$.rrp' AS rrp_raw,
         CASE layout WHEN 'A' THEN j->>'$.material' WHEN 'B' THEN j->>'$.c_fabric_composition'
              WHEN 'C' THEN j->>'$.vendor' WHEN 'D' THEN j->>'$.manufacturer'
              WHEN 'E' THEN j->>'$.fabric_type' END AS material,
         CASE layout WHEN 'A' THEN j->>'$.season_code' WHEN 'B' THEN j->>'$.c_season' WHEN 'C' THEN j->>'$.created_at'
              WHEN 'D' THEN j->>'$.season' WHEN 'E' THEN j->>'$.season_year' END AS season,
         j->>'$.is_active' AS active_raw, j->>'$.stock_status' AS stock_status,
         j->>'$.created_at' AS created_at, j->>'$.updated_at' AS updated_at
  FROM p),
h AS (
  SELECT *, md5(coalesce(product_id, '') || '|' || coalesce(product_name, '') || '|' || coalesce(colour, '') || '|'
                || coalesce(category, '') || '|' || coalesce(subcategory, '') || '|' || coalesce(price_raw, '')
                || '|' || coalesce(cost_raw, '') || '|' || coalesce(rrp_raw, '') || '|' || coalesce(material, '')
                || '|' || coalesce(season, '') || '|' || coalesce(active_raw, '') || '|'
                || coalesce(stock_status, '') || '|' || coalesce(created_at, '') || '|'
                || coalesce(updated_at, '')) AS record_hash
  FROM r)
SELECT product_id, product_name, colour, category, subcategory,
       TRY_CAST(trim(price_raw) AS DECIMAL(18, 2)) AS current_price,
       TRY_CAST(trim(cost_raw) AS DECIMAL(18, 2)) AS cost_price,
       TRY_CAST(trim(rrp_raw) AS DECIMAL(18, 2)) AS rrp, material, season,
       CASE WHEN lower(active_raw) IN ('true', '1') THEN true WHEN lower(active_raw) IN ('false', '0') THEN false
            END AS is_active,
       stock_status, created_at, updated_at, brand, source_system, ingest_date, ingest_ts, record_hash,
       CAST(row_number() OVER w AS INTEGER) AS row_version,
       CAST(count(*) OVER (PARTITION BY brand, product_id) AS INTEGER) AS version_count,
       row_number() OVER w = 1 AS is_latest
FROM h
WINDOW w AS (PARTITION BY brand, product_id
             ORDER BY ingest_date DESC NULLS FIRST, ingest_ts DESC NULLS FIRST, record_hash ASC)
"""

# Product dimension at the default run time 2026-06-30 06:00:00.
DIM_PRODUCTS_SQL = f"""
WITH c AS (SELECT *, CAST(current_price * 100 AS HUGEINT) AS price_c, CAST(cost_price * 100 AS HUGEINT) AS cost_c,
                  CAST(rrp * 100 AS HUGEINT) AS rrp_c
           FROM ({CONFORMED_PRODUCTS_SQL}) WHERE is_latest)
SELECT md5(product_id || '|' || brand) AS product_sk, product_id AS product_nk, product_name, colour, category,
       subcategory, current_price, cost_price, rrp,
       CASE WHEN rrp > 0 THEN {_half_up_sql("(rrp_c - price_c) * 100", "rrp_c", 1, 10)}
            ELSE CAST(0 AS DECIMAL(10, 1)) END AS discount_pct,
       CAST(current_price - cost_price AS DECIMAL(18, 2)) AS margin,
       CASE WHEN current_price > 0 THEN {_half_up_sql("(price_c - cost_c) * 100", "price_c", 1, 10)}
            ELSE CAST(0 AS DECIMAL(10, 1)) END AS margin_pct,
       material, season, is_active, stock_status, brand, source_system, ingest_date,
       TIMESTAMP '2026-06-30 06:00:00' AS dwh_created_at
FROM c
"""

PRODUCT_PERFORMANCE_SQL = f"""
SELECT brand, {BRAND_TIER_SQL} AS brand_tier, category, subcategory, stock_status,
       count(DISTINCT product_nk) AS sku_count,
       {_avg_half_up_sql("current_price", 2, 2)} AS avg_selling_price,
       {_avg_half_up_sql("rrp", 2, 2)} AS avg_rrp,
       {_avg_half_up_sql("margin_pct", 1, 1, 10)} AS avg_margin_pct,
       {_avg_half_up_sql("discount_pct", 1, 1, 10)} AS avg_discount_pct,
       count(*) FILTER (WHERE is_active) AS active_skus,
       count(*) FILTER (WHERE NOT is_active) AS inactive_skus, ingest_date
FROM ({DIM_PRODUCTS_SQL})
GROUP BY brand, category, subcategory, stock_status, ingest_date
"""

NEGATIVE_MARGINS_SQL = f"""
SELECT product_sk, brand, margin FROM ({DIM_PRODUCTS_SQL}) WHERE margin < 0
"""

CUSTOMER_SEGMENTS_SQL = f"""
SELECT brand, {BRAND_TIER_SQL} AS brand_tier, customer_segment, gender, country, count(*) AS customer_count,
       count(*) FILTER (WHERE is_marketing_opted_in) AS opted_in_count,
       {_half_up_sql("count(*) FILTER (WHERE is_marketing_opted_in) * 100", "count(*)", 1, 10)} AS opt_in_rate_pct,
       min(registration_date) AS earliest_registration, max(registration_date) AS latest_registration, ingest_date
FROM ({DIM_CUSTOMERS_SQL})
GROUP BY brand, customer_segment, gender, country, ingest_date
"""

CUSTOMER_SCD2_SQL = f"""
WITH o AS (
  SELECT *, lag(record_hash) OVER (PARTITION BY brand, customer_id
                                   ORDER BY ingest_date, ingest_ts, record_hash) AS prev_hash
  FROM ({CONFORMED_CUSTOMERS_SQL})),
k AS (SELECT * FROM o WHERE prev_hash IS NULL OR prev_hash <> record_hash)
SELECT brand, customer_id, email, first_name, last_name, phone, city, country, customer_segment, registration_date,
       gender, is_marketing_opted_in, record_hash, ingest_ts AS valid_from,
       coalesce(lead(ingest_ts) OVER w, TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
       lead(ingest_ts) OVER w IS NULL AS is_current
FROM k
WINDOW w AS (PARTITION BY brand, customer_id ORDER BY ingest_date, ingest_ts, record_hash)
"""

PRODUCT_SCD2_SQL = f"""
WITH o AS (
  SELECT *, lag(record_hash) OVER (PARTITION BY brand, product_id
                                   ORDER BY ingest_date, ingest_ts, record_hash) AS prev_hash
  FROM ({CONFORMED_PRODUCTS_SQL})),
k AS (SELECT * FROM o WHERE prev_hash IS NULL OR prev_hash <> record_hash)
SELECT brand, product_id, product_name, category, subcategory, current_price, cost_price, rrp, is_active,
       stock_status, record_hash, ingest_ts AS valid_from,
       coalesce(lead(ingest_ts) OVER w, TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
       lead(ingest_ts) OVER w IS NULL AS is_current
FROM k
WINDOW w AS (PARTITION BY brand, product_id ORDER BY ingest_date, ingest_ts, record_hash)
"""

VERSION_DISTRIBUTION_SQL = f"""
SELECT version_count, count(*) AS key_count
FROM (SELECT CAST(count(*) AS INTEGER) AS version_count FROM ({CONFORMED_ORDERS_SQL}) GROUP BY brand, order_id)
GROUP BY version_count ORDER BY version_count DESC LIMIT 10
"""

HISTORY_FRESHNESS_SQL = f"""
SELECT 'orders' AS entity, brand, max(ingest_date) AS latest_ingest_date, count(*) AS total_rows,
       count(*) FILTER (WHERE is_latest) AS current_rows
FROM ({CONFORMED_ORDERS_SQL}) GROUP BY brand
UNION ALL
SELECT 'customers', brand, max(ingest_date), count(*), count(*) FILTER (WHERE is_latest)
FROM ({CONFORMED_CUSTOMERS_SQL}) GROUP BY brand
UNION ALL
SELECT 'products', brand, max(ingest_date), count(*), count(*) FILTER (WHERE is_latest)
FROM ({CONFORMED_PRODUCTS_SQL}) GROUP BY brand
"""
