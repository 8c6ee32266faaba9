"""Service levels of the nightly loads: which histories got no rows, or got them late."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from strata.operators.versioning import latest_per_key
from strata.sources.sinks import append, fitted, run_location
from strata.sources.tables import path_exists, read_table
from strata.streaming.sources import ORDER_HISTORY_SCHEMA

HISTORIES = {"orders": "order_history", "customers": "customer_history", "products": "product_history"}
DUE_HOUR, DUE_ZONE = 7, "Europe/London"
GROUP = ["entity", "brand"]
STORED_COUNTS = "entity string, brand string, run_date date, new_rows long, on_time_rows long, run_no int"


def load_counts(histories: dict[str, DataFrame]) -> DataFrame:
    """Rows, and rows that came in time, of each entity, brand and ingest date."""
    day = F.col("ingest_date")
    due = F.make_timestamp(F.year(day), F.month(day), F.day(day), F.lit(DUE_HOUR), F.lit(0), F.lit(0), F.lit(DUE_ZONE))
    in_time = F.coalesce(F.col("ingest_time").try_cast("timestamp") <= due, F.lit(False))
    return reduce(DataFrame.unionByName, [
        rows.groupBy(F.lit(entity).alias("entity"), "brand", day.alias("run_date")).agg(
            F.count(F.lit(1)).alias("new_rows"), F.count_if(in_time).alias("on_time_rows"))
        for entity, rows in histories.items()])


def sla_report(counts: DataFrame) -> DataFrame:
    """Every brand's loads on every run date since its first, with what was missing or late.

    Run dates are those on which any table got rows."""
    # One value for each day, however many rows were loaded.
    days = sorted(row.run_date for row in counts.select("run_date").distinct().collect())
    later = F.filter(F.array(*map(F.lit, days)) if days else F.array().cast("array<date>"), lambda day: day >= F.col("first"))
    grid = counts.groupBy(*GROUP).agg(F.min("run_date").alias("first")).select(*GROUP, F.explode(later).alias("run_date"))
    so_far = Window.partitionBy(*GROUP).orderBy("run_date")
    filled = grid.join(counts, [*GROUP, "run_date"], "left").select(
        *GROUP, "run_date", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("new_rows", "on_time_rows")])
    last_load = F.max(F.when(F.col("new_rows") > 0, F.col("run_date"))).over(so_far)
    status = F.when(F.col("new_rows") == 0, "missing").when(F.col("on_time_rows") < F.col("new_rows"), "late").otherwise("on_time")
    return filled.select(*GROUP, "run_date", "new_rows", F.lag("new_rows").over(so_far).alias("previous_new_rows"),
                         F.sum("new_rows").over(so_far).alias("total_rows"), "on_time_rows",
                         F.date_diff("run_date", last_load).cast("int").alias("days_since_load"), status.alias("status"))


def load_sla_report_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Count the loads, store the counts and report on all of them.

    With the same ``out``, a later run counts only from the last stored day on
    and compares with what earlier runs have stored.  A history that has not been
    landed yet counts as empty."""
    counts = T.StructType.fromDDL(STORED_COUNTS)
    stored_at = f"{out or run_location(spark, 'load_reports')}/counts"
    histories = {entity: read_table(spark, folder, table, ORDER_HISTORY_SCHEMA) for entity, table in HISTORIES.items()}
    run_no = 0
    if path_exists(spark, stored_at):
        last_run, last_day = spark.read.parquet(stored_at).agg(F.max("run_no"), F.max("run_date")).first()
        if last_run is not None:
            run_no = last_run + 1
            histories = {entity: rows.where(F.col("ingest_date") >= last_day) for entity, rows in histories.items()}
    append(fitted(load_counts(histories).withColumn("run_no", F.lit(run_no)), counts), stored_at)
    stored = spark.read.schema(counts).parquet(stored_at)
    return sla_report(latest_per_key(stored, [*GROUP, "run_date"], [F.col("run_no").desc()]).drop("run_no"))


# ---------------------------------------------------------------- reference SQL

LOAD_SLA_SQL = """
WITH r AS (SELECT 'orders' AS entity, brand, ingest_date, ingest_time FROM order_history
           UNION ALL SELECT 'customers', brand, ingest_date, ingest_time FROM customer_history
           UNION ALL SELECT 'products', brand, ingest_date, ingest_time FROM product_history),
d AS (SELECT DISTINCT ingest_date AS run_date FROM r),
b AS (SELECT entity, brand, min(ingest_date) AS first FROM r GROUP BY ALL),
n AS (SELECT entity, brand, ingest_date AS run_date, count(*) AS new_rows,
             count(*) FILTER (TRY_CAST(ingest_time AS TIMESTAMPTZ)
                              <= timezone('Europe/London', ingest_date + INTERVAL 7 HOUR)) AS on_time_rows
      FROM r GROUP BY ALL),
g AS (SELECT b.entity, b.brand, d.run_date, coalesce(new_rows, 0) AS new_rows, coalesce(on_time_rows, 0) AS on_time_rows
      FROM b JOIN d ON d.run_date >= b.first LEFT JOIN n ON n.entity = b.entity AND n.brand = b.brand AND n.run_date = d.run_date)
SELECT entity, brand, run_date, new_rows, lag(new_rows) OVER w AS previous_new_rows,
       CAST(sum(new_rows) OVER w AS BIGINT) AS total_rows, on_time_rows,
       CAST(run_date - max(CASE WHEN new_rows > 0 THEN run_date END) OVER w AS INTEGER) AS days_since_load,
       CASE WHEN new_rows = 0 THEN 'missing' WHEN on_time_rows < new_rows THEN 'late' ELSE 'on_time' END AS status
FROM g WINDOW w AS (PARTITION BY entity, brand ORDER BY run_date)
"""
