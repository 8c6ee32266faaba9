"""Views of customers across brands and time: who they are, what they bought as
members of which segment, and which channels brought them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from strata.functions.keys import surrogate_key
from strata.plans import commerce as C, marketing as M
from strata.sources.sinks import publish
from strata.sources.tables import read_table

GUEST = "GUEST"  # customer id of orders placed without an account
TOUCH_DAYS = 30
WHITE_SPACE = " \t\n\x0b\x0c\r"


def persons(customer_history: DataFrame) -> DataFrame:
    """The person (person_key) behind every current customer of every brand.

    Customers with the same email, in any case, are one person; a customer
    without email is a person alone."""
    email = F.lower(F.btrim("email", F.lit(WHITE_SPACE)))
    return C.current_customers(customer_history).where(F.col("customer_id").isNotNull()).select(
        "brand", "customer_id",
        F.coalesce(F.when(email != "", email), surrogate_key("customer_id", "brand")).alias("person_key"))


def customer_360(customer_history: DataFrame, order_history: DataFrame) -> DataFrame:
    """One row per person with the totals of their current orders.

    Orders are summed per customer before they meet the customers, so large
    buyers are one row by then."""
    customers = persons(customer_history)
    orders = C.current_orders(order_history).where(F.col("customer_id") != GUEST)
    bought = orders.groupBy("brand", "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum(C.net_revenue()), F.lit(0)).alias("revenue"),
        F.min(F.to_date("order_timestamp")).alias("first"), F.max(F.to_date("order_timestamp")).alias("last"))
    by_brand = customers.join(bought, ["brand", "customer_id"], "left").groupBy("person_key", "brand").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"),
        F.min("first").alias("first"), F.max("last").alias("last"))
    best = F.min(F.when(F.col("orders") > 0, F.struct((-F.col("revenue")).alias("least"), "brand")))
    return by_brand.groupBy("person_key").agg(
        F.sum("customers").alias("customer_count"), F.count(F.lit(1)).alias("brand_count"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("total_net_revenue"),
        F.min("first").alias("first_order_date"), F.max("last").alias("last_order_date"),
        best["brand"].alias("top_brand"))


def customer_retention(customer_history: DataFrame, order_history: DataFrame) -> DataFrame:
    """How many persons of each cohort, the month of their first order at any brand,
    buy again in each month after it, and for how much."""
    orders = C.current_orders(order_history).where((F.col("customer_id") != GUEST) & F.col("order_timestamp").isNotNull())
    monthly = orders.groupBy("brand", "customer_id", F.trunc("order_timestamp", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum(C.net_revenue()), F.lit(0)).alias("revenue"))
    by_person = monthly.join(persons(customer_history), ["brand", "customer_id"]).groupBy("person_key", "month").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy("person_key"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since_first")
    active = by_person.withColumn("cohort_month", cohort).groupBy("cohort_month", since).agg(
        F.count(F.lit(1)).alias("active_persons"), F.sum("orders").alias("order_count"),
        F.sum("revenue").cast("decimal(28,2)").alias("net_revenue"))
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_persons"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since_first", "cohort_size", "active_persons",
        (F.col("active_persons") / F.col("cohort_size") * 100).alias("retention_pct"), "order_count", "net_revenue")


def segment_sales_at_order_time(order_history: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Monthly orders, customers and net revenue per brand and the segment that
    the customer had when ordering; null for guests and unknown customers."""
    # Guest orders match nobody.  Their order id in the join key spreads them over all tasks.
    guest = F.coalesce(F.col("customer_id") == GUEST, F.lit(True))
    orders = C.current_orders(order_history).select(
        "brand", "order_id", "order_timestamp", surrogate_key("customer_id", "brand").alias("customer_sk"),
        C.net_revenue().alias("net_revenue"), guest.alias("guest"),
        F.when(guest, F.col("order_id")).otherwise(F.col("customer_id")).alias("customer_id"))
    segments = C.customer_type2(customer_history).select("brand", "customer_id", "customer_segment", "valid_from",
                                                         "valid_to")
    o, s = orders.alias("o"), segments.alias("s")
    at_the_time = ((F.col("o.brand") == F.col("s.brand")) & (F.col("o.customer_id") == F.col("s.customer_id"))
                   & ~F.col("o.guest") & (F.col("s.valid_from") <= F.col("o.order_timestamp"))
                   & (F.col("o.order_timestamp") < F.col("s.valid_to")))
    # Landing days and times can disagree, so intervals may overlap: the latest counts.
    placed = o.join(s, at_the_time, "left").groupBy(
        "o.brand", "o.order_id", "o.order_timestamp", "o.customer_sk", "o.net_revenue").agg(
        F.max(F.struct("s.valid_from", "s.customer_segment"))["customer_segment"].alias("customer_segment"))
    return placed.groupBy(F.trunc("order_timestamp", "month").alias("order_month"), "brand", "customer_segment").agg(
        F.count(F.lit(1)).alias("order_count"), F.countDistinct("customer_sk").alias("customer_count"),
        F.sum("net_revenue").alias("net_revenue"))


def channel_attribution(sessions: DataFrame, days: int = TOUCH_DAYS) -> DataFrame:
    """Conversions and revenue credited to channels by first touch, last touch and equal shares.

    ``sessions`` are rows of the web session fact.  A conversion's touches are
    the visitor's sessions of the ``days`` before it and itself.  Credit is
    summed in windows over each visitor's sessions, so no pairs are built."""
    span = days * 86_400_000_000
    start = F.lit("1970-01-01").cast("timestamp_ntz")
    at = F.timestamp_diff("MICROSECOND", start, F.col("session_timestamp").cast("timestamp_ntz"))
    visits = Window.partitionBy("brand", "user_pseudo_id").orderBy("at")
    before, after = visits.rangeBetween(-span, 0), visits.rangeBetween(0, span)
    converted = F.coalesce(F.col("transactions") > 0, F.lit(False))
    channel = F.col("traffic_source_l1").alias("channel")
    touched = (sessions.select("brand", "user_pseudo_id", "session_id", at.alias("at"), channel,
                               converted.cast("int").alias("won"),
                               F.when(converted, F.coalesce("revenue", F.lit(0))).otherwise(F.lit(0))
                               .cast("decimal(18,2)").alias("revenue"))
               .withColumn("touches", F.count(F.lit(1)).over(before))
               .withColumn("first", F.min(F.struct("at", "session_id", "channel")).over(before))
               .withColumn("shared", F.sum(F.col("won") / F.col("touches")).over(after))
               .withColumn("shared_revenue", F.sum(F.col("revenue").cast("double") / F.col("touches")).over(after)))
    no_money, none = F.lit(0).cast("decimal(18,2)"), F.lit(0)

    def credit(channel, first, first_revenue, last, last_revenue, linear, linear_revenue):
        return F.struct(channel.alias("channel"), first.alias("first"), first_revenue.alias("first_revenue"),
                        last.alias("last"), last_revenue.alias("last_revenue"),
                        linear.cast("double").alias("linear"), linear_revenue.cast("double").alias("linear_revenue"))

    credits = touched.select("brand", F.explode(F.array(
        credit(F.col("first.channel"), F.col("won"), F.col("revenue"), none, no_money, none, none),
        credit(F.col("channel"), none, no_money, F.col("won"), F.col("revenue"), F.col("shared"),
               F.col("shared_revenue")))).alias("c")).select("brand", "c.*")
    return credits.where((F.col("first") > 0) | (F.col("linear") > 0)).groupBy("brand", "channel").agg(
        F.sum("first").alias("first_touch_conversions"), F.sum("first_revenue").alias("first_touch_revenue"),
        F.sum("last").alias("last_touch_conversions"), F.sum("last_revenue").alias("last_touch_revenue"),
        F.sum("linear").alias("linear_conversions"), F.sum("linear_revenue").alias("linear_revenue"))


# ---------------------------------------------------------------- jobs over landed tables

def customer_360_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Overwrite the single customer view."""
    return publish(customer_360(read_table(spark, folder, "customer_history"),
                                read_table(spark, folder, "order_history")), "customer_360", out)


def segment_sales_at_order_time_query(spark: SparkSession, folder: str) -> DataFrame:
    return segment_sales_at_order_time(read_table(spark, folder, "order_history"),
                                       read_table(spark, folder, "customer_history"))


def channel_attribution_query(spark: SparkSession, folder: str) -> DataFrame:
    return channel_attribution(M.fact_web_sessions(read_table(spark, folder, "web_sessions")))


def customer_retention_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    tables = (read_table(spark, folder, name) for name in ("customer_history", "order_history"))
    return publish(customer_retention(*tables), "customer_retention", out)


# ---------------------------------------------------------------- reference SQL
# The same results in DuckDB's dialect over the landed tables; the tests compare both.

CUSTOMERS_SQL = f"""
SELECT brand, md5(customer_id || '|' || brand) AS customer_sk,
       coalesce(nullif(lower(trim(email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), ''),
                md5(customer_id || '|' || brand)) AS person_key
FROM ({C.CONFORMED_CUSTOMERS_SQL}) WHERE is_latest AND customer_id IS NOT NULL AND customer_id <> 'GUEST'
"""

CUSTOMER_360_SQL = f"""
WITH c AS ({CUSTOMERS_SQL}),
o AS (SELECT c.person_key, f.brand, f.order_date, coalesce(f.net_revenue, 0) AS net
      FROM ({C.FACT_ORDERS_SQL}) f JOIN c ON c.customer_sk = f.customer_sk),
best AS (SELECT person_key, brand FROM o GROUP BY person_key, brand
         QUALIFY row_number() OVER (PARTITION BY person_key ORDER BY sum(net) DESC, brand) = 1),
t AS (SELECT person_key, count(*) AS n, sum(net) AS net, min(order_date) AS lo, max(order_date) AS hi FROM o GROUP BY 1)
SELECT c.person_key, count(*) AS customer_count, count(DISTINCT c.brand) AS brand_count,
       coalesce(any_value(t.n), 0) AS order_count, coalesce(any_value(t.net), 0) AS total_net_revenue,
       any_value(t.lo) AS first_order_date, any_value(t.hi) AS last_order_date, any_value(best.brand) AS top_brand
FROM c LEFT JOIN t USING (person_key) LEFT JOIN best USING (person_key) GROUP BY c.person_key
"""

SEGMENT_SALES_SQL = f"""
WITH s AS (SELECT *, md5(customer_id || '|' || brand) AS customer_sk FROM ({C.CUSTOMER_SCD2_SQL})
           WHERE customer_id <> 'GUEST'),
o AS (SELECT f.order_sk, f.order_nk, f.brand, f.order_date, f.customer_sk, f.net_revenue, s.customer_segment
      FROM ({C.FACT_ORDERS_SQL}) f
      LEFT JOIN s ON s.customer_sk = f.customer_sk AND s.valid_from <= f.order_timestamp
                 AND f.order_timestamp < s.valid_to
      QUALIFY row_number() OVER (PARTITION BY f.brand, f.order_nk ORDER BY s.valid_from DESC NULLS LAST) = 1)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, brand, customer_segment,
       count(*) AS order_count, count(DISTINCT customer_sk) AS customer_count, sum(net_revenue) AS net_revenue
FROM o GROUP BY ALL
"""

CHANNEL_ATTRIBUTION_SQL = f"""
WITH s AS (SELECT brand, user_pseudo_id, session_id, session_timestamp AS at, traffic_source_l1 AS channel,
                  transactions > 0 AS won, coalesce(revenue, 0) AS revenue FROM ({M.WEB_SESSIONS_FACT_SQL})),
p AS (SELECT c.brand, c.session_id AS conversion, t.channel, c.revenue, t.session_id = c.session_id AS is_last,
             row_number() OVER (PARTITION BY c.brand, c.session_id ORDER BY t.at, t.session_id) = 1 AS is_first,
             count(*) OVER (PARTITION BY c.brand, c.session_id) AS n
      FROM s c JOIN s t ON c.won AND t.brand = c.brand AND t.user_pseudo_id = c.user_pseudo_id
                       AND t.at BETWEEN c.at - INTERVAL 30 DAY AND c.at)
SELECT brand, channel, count(*) FILTER (is_first) AS first_touch_conversions,
       coalesce(sum(revenue) FILTER (is_first), 0) AS first_touch_revenue,
       count(*) FILTER (is_last) AS last_touch_conversions,
       coalesce(sum(revenue) FILTER (is_last), 0) AS last_touch_revenue,
       sum(1.0::DOUBLE / n) AS linear_conversions, sum(revenue::DOUBLE / n) AS linear_revenue
FROM p GROUP BY brand, channel
"""

CUSTOMER_RETENTION_SQL = f"""
WITH c AS ({CUSTOMERS_SQL}),
o AS (SELECT c.person_key, CAST(date_trunc('month', f.order_date) AS DATE) AS month, coalesce(f.net_revenue, 0) AS net,
             min(date_trunc('month', f.order_date)) OVER (PARTITION BY c.person_key) AS cohort
      FROM ({C.FACT_ORDERS_SQL}) f JOIN c ON c.customer_sk = f.customer_sk WHERE f.order_date IS NOT NULL),
s AS (SELECT cohort, count(DISTINCT person_key) AS n FROM o GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since_first,
       any_value(n) AS cohort_size, count(DISTINCT person_key) AS active_persons,
       count(DISTINCT person_key) / any_value(n) * 100 AS retention_pct, count(*) AS order_count,
       CAST(sum(net) AS DECIMAL(28,2)) AS net_revenue
FROM o JOIN s USING (cohort) GROUP BY ALL
"""
