"""Erasing persons who have long bought nothing from the landed histories.

Both histories are written anew: the persons' customer records are left out, and
their orders stay with all amounts, but as guest orders.  The job then reads
back what it wrote and fails if an erased customer is still named there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strata.plans import commerce as C
from strata.plans.brands import layout_of_source
from strata.plans.commerce_layouts import CUSTOMER_FIELDS, ORDER_FIELDS, canonical_columns, parse_schema
from strata.plans.customer_views import CUSTOMER_360_SQL, CUSTOMERS_SQL, GUEST, persons
from strata.sources.sinks import ensure_checkpoint_dir, publish, run_location
from strata.sources.tables import read_table

INACTIVE_DAYS = 180
CUSTOMER_OF = {"customer_history": CUSTOMER_FIELDS["customer_id"], "order_history": ORDER_FIELDS["customer_id"]}
JSON_VALUE = r'(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^",}\s]++)'


def _customer_id(table: str) -> Column:
    """The customer that a landed record names, null if the record is unreadable."""
    field = {"customer_id": CUSTOMER_OF[table]}
    return canonical_columns(field, F.from_json("payload", parse_schema(field)), layout_of_source())[0]


def inactive_customers(customer_history: DataFrame, order_history: DataFrame, days: int = INACTIVE_DAYS) -> DataFrame:
    """The customers (brand, customer_id) of all persons whose last order at any brand is
    more than ``days`` days older than the latest order; persons without dated orders aren't among them."""
    ensure_checkpoint_dir(customer_history.sparkSession)
    last_orders = C.current_orders(order_history).groupBy("brand", "customer_id").agg(
        F.max(F.to_date("order_timestamp")).alias("last_order")).checkpoint()
    latest = F.lit(last_orders.agg(F.max("last_order")).first()[0]).cast("date")
    customers = persons(customer_history).where(F.col("customer_id") != GUEST).join(
        last_orders, ["brand", "customer_id"], "left").checkpoint()
    inactive = customers.groupBy("person_key").agg(F.max("last_order").alias("last_order")).where(
        F.date_diff(latest, "last_order") > days).select("person_key")
    return customers.join(inactive, "person_key").select("brand", "customer_id").checkpoint()


def _marked(history: DataFrame, table: str, erased: DataFrame) -> DataFrame:
    """The landed rows, with ``erase`` true where they name an erased customer."""
    # Records of guests or without customer match nobody; a hash in the join key spreads them over all tasks.
    nobody = F.coalesce(F.col("named") == GUEST, F.lit(True))
    landed = history.withColumn("named", _customer_id(table)).withColumn(
        "spread", F.when(nobody, F.pmod(F.xxhash64("payload"), F.lit(1 << 20)) + 1).otherwise(0))
    gone = erased.select(F.col("brand").alias("gone_brand"), "customer_id", F.lit(0).alias("gone_spread"), F.lit(True).alias("gone"))
    same = (landed["brand"].eqNullSafe(gone["gone_brand"]) & (landed["named"] == gone["customer_id"])
            & (landed["spread"] == gone["gone_spread"]))
    return landed.join(gone, same, "left").select(*history.columns, F.coalesce("gone", F.lit(False)).alias("erase"))


def without_customers(customer_history: DataFrame, erased: DataFrame) -> DataFrame:
    """The landed customer versions of all others, also versions with other emails being gone."""
    return _marked(customer_history, "customer_history", erased).where(~F.col("erase")).drop("erase")


def as_guest_orders(order_history: DataFrame, erased: DataFrame) -> DataFrame:
    """All landed order versions; those of erased customers name the guest customer, their text being otherwise the same."""
    fields = "|".join(dict.fromkeys(CUSTOMER_OF["order_history"]))
    guest = F.regexp_replace("payload", rf'("(?:{fields})"\s*+:\s*+){JSON_VALUE}', f'$1"{GUEST}"')
    return _marked(order_history, "order_history", erased).withColumn(
        "payload", F.when(F.col("erase"), guest).otherwise(F.col("payload"))).drop("erase")


def erasure_report(table: str, before: DataFrame, after: DataFrame, erased: DataFrame) -> DataFrame:
    """Rows of each brand before and after, rows and customers erased, and customers
    that should be gone but are still named (``remaining``)."""
    def rows(history: DataFrame, was: int) -> DataFrame:
        return history.groupBy("brand", _customer_id(table).alias("named")).agg(F.count(F.lit(1)).alias("n")).select(
            "brand", "named", (F.col("n") * was).alias("was"), (F.col("n") * (1 - was)).alias("now"))

    counts = rows(before, 1).unionByName(rows(after, 0)).groupBy("brand", "named").agg(
        F.sum("was").alias("was"), F.sum("now").alias("now"))
    gone = erased.select(F.col("brand").alias("gone_brand"), "customer_id")
    both = counts.join(gone, counts["brand"].eqNullSafe(gone["gone_brand"]) & (counts["named"] == gone["customer_id"]), "left")
    erase = F.col("customer_id").isNotNull()
    return both.groupBy(F.lit(table).alias("table_name"), "brand").agg(
        F.sum("was").alias("rows_before"), F.sum(F.when(erase, F.col("was")).otherwise(0)).alias("rows_erased"),
        F.count_if(erase & (F.col("was") > 0)).alias("customers_erased"), F.sum("now").alias("rows_after"),
        F.count_if(erase & (F.col("now") > 0)).alias("remaining"))


def customer_data_erasure_job(spark: SparkSession, folder: str, out: str | None = None,
                              days: int = INACTIVE_DAYS) -> DataFrame:
    """Write both histories without the inactive persons, in the landed form, to a new
    folder, and report what was erased of each table and brand.

    The landed tables themselves stay as they are until the new folder takes their place."""
    target = out or run_location(spark, "erasure")
    landed = {name: read_table(spark, folder, name) for name in CUSTOMER_OF}
    erased = inactive_customers(landed["customer_history"], landed["order_history"], days)
    reports = []
    for name, rewrite in (("customer_history", without_customers), ("order_history", as_guest_orders)):
        written = publish(rewrite(landed[name], erased), name, f"{target}/{name}.parquet", mode="errorifexists")
        reports.append(erasure_report(name, landed[name], written, erased))
    report = publish(reports[0].unionByName(reports[1]), "erasure_report", f"{target}/report", mode="errorifexists")
    if not report.where(F.col("remaining") > 0).isEmpty():
        raise RuntimeError(f"The histories under {target} still name erased customers: see the report beside them.")
    return report.drop("remaining")


# ---------------------------------------------------------------- reference SQL

CUSTOMER_DATA_ERASURE_SQL = f"""
WITH gone AS (SELECT customer_sk FROM ({CUSTOMERS_SQL}) JOIN ({CUSTOMER_360_SQL}) USING (person_key)
              WHERE last_order_date < (SELECT max(order_date) FROM ({C.FACT_ORDERS_SQL})) - {INACTIVE_DAYS}),
h AS (SELECT 'customer_history' AS table_name, brand, md5(customer_id || '|' || brand) AS sk FROM ({C.CONFORMED_CUSTOMERS_SQL})
      UNION ALL SELECT 'order_history', brand, md5(customer_id || '|' || brand) FROM ({C.CONFORMED_ORDERS_SQL})),
m AS (SELECT h.*, gone.customer_sk IS NOT NULL AS erase FROM h LEFT JOIN gone ON gone.customer_sk = h.sk)
SELECT table_name, brand, count(*) AS rows_before, count(*) FILTER (erase) AS rows_erased,
       count(DISTINCT sk) FILTER (erase) AS customers_erased,
       count(*) FILTER (NOT erase OR table_name = 'order_history') AS rows_after
FROM m GROUP BY table_name, brand
"""
