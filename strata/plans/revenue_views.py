"""Revenue seen over time and from several sides: how late order versions changed
figures already reported, and what platforms claim against what was booked."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from strata.operators.versioning import latest_per_key
from strata.plans import commerce as C, marketing as M
from strata.sources.sinks import publish
from strata.sources.tables import read_table

KEY = ["brand", "order_id"]


def revenue_restatements(order_history: DataFrame) -> DataFrame:
    """Orders and net revenue per brand and order month as known at the end of each month with loads.

    An order counts from the month its version arrived until a newer one
    replaces it.  Only these changes are summed, so no order is repeated for
    all the month ends at which it was known."""
    loaded = F.last_day("ingest_date")
    versions = C.canonical_orders(order_history).withColumn("cutoff_date", loaded)
    at_cutoff = latest_per_key(versions, [*KEY, "cutoff_date"], C.newest_first()).select(
        *KEY, "cutoff_date", F.trunc("order_timestamp", "month").alias("order_month"),
        F.coalesce(C.net_revenue(), F.lit(0)).alias("net"))
    replaced = F.lead("cutoff_date").over(Window.partitionBy(*KEY).orderBy("cutoff_date"))
    changes = at_cutoff.withColumn("replaced", replaced).select("brand", "order_month", F.explode(F.array(
        F.struct(F.col("cutoff_date"), F.lit(1).alias("orders"), F.col("net").cast("decimal(28,2)").alias("net")),
        F.struct(F.col("replaced").alias("cutoff_date"), F.lit(-1).alias("orders"),
                 (-F.col("net")).cast("decimal(28,2)").alias("net")))).alias("change")).select(
        "brand", "order_month", "change.*").where("cutoff_date IS NOT NULL")
    by_month = changes.groupBy("brand", "order_month", "cutoff_date").agg(F.sum("orders").alias("orders"), F.sum("net").alias("net"))

    # One row for each month with loads; every figure gets a row at each from its first on.
    cutoffs = sorted(row[0] for row in order_history.select(loaded).distinct().collect() if row[0])
    group = ["brand", "order_month"]
    later = F.filter(F.array(*map(F.lit, cutoffs)) if cutoffs else F.array().cast("array<date>"), lambda day: day >= F.col("first"))
    grid = by_month.groupBy(*group).agg(F.min("cutoff_date").alias("first")).select(*group, F.explode(later).alias("cutoff_date"))
    none = grid.select(*group, "cutoff_date", F.lit(0).cast("bigint").alias("orders"), F.lit(0).cast("decimal(38,2)").alias("net"))
    known = by_month.unionByName(none).groupBy(*group, "cutoff_date").agg(F.sum("orders").alias("orders"), F.sum("net").alias("net"))
    so_far = Window.partitionBy(*group).orderBy("cutoff_date")
    figures = known.select("cutoff_date", *group, F.sum("orders").over(so_far).alias("order_count"),
                           F.sum("net").over(so_far).cast("decimal(28,2)").alias("net_revenue")).where("order_count > 0")
    first = F.first("net_revenue").over(so_far)
    return figures.select("cutoff_date", *group, "order_count", "net_revenue", first.alias("first_net_revenue"),
                          (F.col("net_revenue") - first).cast("decimal(28,2)").alias("restated_revenue"))


AMOUNTS = ["google_claimed", "google_measured", "email_claimed", "email_measured", "influencer_claimed",
           "influencer_measured", "site_revenue", "booked_revenue"]
MEASURED = {"Google Ads": "google_measured", "Google Shopping": "google_measured", "Email / CRM": "email_measured",
            "Influencer": "influencer_measured"}


def revenue_reconciliation(feed_rows: DataFrame, sessions: DataFrame, order_history: DataFrame) -> DataFrame:
    """Monthly revenue per brand that platforms claim, the shop measured and orders booked.

    Each side is summed by itself, so a month that only one of them has stays."""
    def monthly(rows: DataFrame, day: str, amounts: dict) -> DataFrame:
        dated = rows.where(F.col(day).isNotNull()).groupBy(F.trunc(day, "month").alias("month_start"), "brand")
        return dated.agg(*[F.sum(amounts.get(name, F.lit(0))).cast("decimal(28,2)").alias(name) for name in AMOUNTS])

    claims = M.feed_measures(feed_rows).where(F.col("feed").isin("google", "email", "influencer"))
    source = F.col("traffic_source_l2")
    measured = {column: F.when(source.isin(*[name for name, to in MEASURED.items() if to == column]), F.col("revenue"))
                for column in MEASURED.values()}
    sides = [
        monthly(claims, "date_nk", {f"{feed}_claimed": F.when(F.col("feed") == feed, F.col("revenue"))
                                    for feed in ("google", "email", "influencer")}),
        monthly(M.fact_web_sessions(sessions), "date_nk", {**measured, "site_revenue": F.col("revenue")}),
        monthly(C.fact_orders(order_history), "order_date", {"booked_revenue": F.col("net_revenue")}),
    ]
    total = reduce(DataFrame.unionByName, sides).groupBy("month_start", "brand").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("decimal(28,2)").alias(name) for name in AMOUNTS])
    claimed = F.col("google_claimed") + F.col("email_claimed") + F.col("influencer_claimed")
    return total.withColumn("claimed_to_booked", F.try_divide(claimed.cast("double"), F.col("booked_revenue").cast("double")))


def revenue_restatements_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return publish(revenue_restatements(read_table(spark, folder, "order_history")), "revenue_restatements", out)


def revenue_reconciliation_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    tables = (read_table(spark, folder, name) for name in ("marketing_feed", "web_sessions", "order_history"))
    return publish(revenue_reconciliation(*tables), "revenue_reconciliation", out)


# ---------------------------------------------------------------- reference SQL

REVENUE_RESTATEMENTS_SQL = f"""
WITH v AS ({C.CONFORMED_ORDERS_SQL}),
c AS (SELECT DISTINCT last_day(ingest_date) AS cutoff_date FROM order_history),
k AS (SELECT c.cutoff_date, v.brand, CAST(date_trunc('month', v.order_timestamp) AS DATE) AS order_month,
             coalesce(v.total_amount - coalesce(v.discount_amount, 0), 0) AS net
      FROM c JOIN v ON v.ingest_date <= c.cutoff_date
      QUALIFY row_number() OVER (PARTITION BY c.cutoff_date, v.brand, v.order_id
                                 ORDER BY v.ingest_date DESC, v.ingest_ts DESC, v.record_hash) = 1),
g AS (SELECT cutoff_date, brand, order_month, count(*) AS order_count, CAST(sum(net) AS DECIMAL(28,2)) AS net_revenue
      FROM k GROUP BY ALL)
SELECT *, first(net_revenue) OVER w AS first_net_revenue, net_revenue - first(net_revenue) OVER w AS restated_revenue
FROM g WINDOW w AS (PARTITION BY brand, order_month ORDER BY cutoff_date)
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH r AS (
  SELECT date_nk AS day, brand, 'google_claimed' AS side, conversions_value AS amount FROM ({M.GOOGLE_FACT_SQL})
  UNION ALL SELECT date_nk, brand, 'email_claimed', revenue FROM ({M.EMAIL_FACT_SQL})
  UNION ALL SELECT date_nk, brand, 'influencer_claimed', revenue_attributed FROM ({M.INFLUENCER_FACT_SQL})
  UNION ALL SELECT date_nk, brand, 'site ' || coalesce(traffic_source_l2, ''), revenue FROM ({M.WEB_SESSIONS_FACT_SQL})
  UNION ALL SELECT order_date, brand, 'booked', net_revenue FROM ({C.FACT_ORDERS_SQL}) WHERE order_date IS NOT NULL),
t AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, brand,
  coalesce(sum(amount) FILTER (side = 'google_claimed'), 0) AS google_claimed,
  coalesce(sum(amount) FILTER (side IN ('site Google Ads', 'site Google Shopping')), 0) AS google_measured,
  coalesce(sum(amount) FILTER (side = 'email_claimed'), 0) AS email_claimed,
  coalesce(sum(amount) FILTER (side = 'site Email / CRM'), 0) AS email_measured,
  coalesce(sum(amount) FILTER (side = 'influencer_claimed'), 0) AS influencer_claimed,
  coalesce(sum(amount) FILTER (side = 'site Influencer'), 0) AS influencer_measured,
  coalesce(sum(amount) FILTER (side LIKE 'site %'), 0) AS site_revenue,
  coalesce(sum(amount) FILTER (side = 'booked'), 0) AS booked_revenue
  FROM r GROUP BY ALL)
SELECT *, CAST(google_claimed + email_claimed + influencer_claimed AS DOUBLE)
          / nullif(CAST(booked_revenue AS DOUBLE), 0) AS claimed_to_booked FROM t
"""
