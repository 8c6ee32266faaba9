"""Incremental refresh of the order fact from newly landed order versions.

An index kept beside the fact holds one small row for each order: which version
the fact shows, and on which order date it lies.  A micro-batch looks up just
the index buckets of its orders.  Versions older than the shown one change
nothing; for newer ones only the date partitions that their orders enter or
leave are rewritten.  The index is replaced after the fact, so replaying a batch
after a failure finds the old dates again and gives the same result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from strata.operators.versioning import latest_per_key
from strata.plans import commerce as C
from strata.settings import DEFAULT_RUN_TS
from strata.sources.sinks import ensure_checkpoint_dir, run_location
from strata.sources.tables import path_exists
from strata.streaming.keyed_table import KeyedTable
from strata.streaming.sources import ORDER_HISTORY_SCHEMA, stream_landed_table

KEY = ["brand", "order_id"]
INDEX_SCHEMA = T.StructType([
    T.StructField("brand", T.StringType()), T.StructField("order_id", T.StringType()),
    T.StructField("ingest_date", T.DateType()), T.StructField("ingest_ts", T.TimestampNTZType()),
    T.StructField("record_hash", T.StringType()), T.StructField("order_date", T.DateType())])


def _table_name(out: str) -> str:
    return "order_fact_" + hashlib.sha1(out.encode()).hexdigest()[:12]


def _ensure_fact_table(spark: SparkSession, out: str, example: DataFrame) -> str:
    """The fact as an external table partitioned by order_date (created once,
    partitions reloaded after a restart)."""
    name = _table_name(out)
    if not spark.catalog.tableExists(name):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in example.schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet PARTITIONED BY (order_date) "
                  f"LOCATION '{out}/fact'")
        if path_exists(spark, f"{out}/fact"):
            spark.sql(f"MSCK REPAIR TABLE {name}")
    return name


def _age(df: DataFrame):
    """Orders versions from old to new as ``newest_first`` does, but for the hash; an unreadable time is the newest."""
    return F.struct(*[part for name in ("ingest_date", "ingest_ts") for part in (df[name].isNull(), df[name])])


def _newer_versions(versions: DataFrame, index: DataFrame) -> DataFrame:
    """The latest version of each order that is newer than the indexed one, with the
    date the fact has for the order (old_date) and whether it has the order at all."""
    newest = latest_per_key(versions, KEY, C.newest_first())
    same = [newest[key].eqNullSafe(index[key]) for key in KEY]
    newer = (_age(newest) > _age(index)) | (
        _age(newest).eqNullSafe(_age(index)) & (newest["record_hash"] < index["record_hash"]))
    return newest.join(index.withColumn("known", F.lit(True)), same, "left").where(F.col("known").isNull() | newer).select(
        *[newest[name] for name in versions.columns], index["order_date"].alias("old_date"),
        F.coalesce("known", F.lit(False)).alias("known"))


def refresh_batch(batch: DataFrame, batch_id: int, out: str, run_ts=DEFAULT_RUN_TS, buckets: int = 256) -> None:
    """Apply one micro-batch of landed order history rows to the fact.

    ``buckets`` of the order index must stay the same for all batches."""
    spark = batch.sparkSession
    index = KeyedTable(spark, f"{out}/index", INDEX_SCHEMA, KEY, buckets)
    versions = latest_per_key(C.canonical_orders(batch), KEY, C.newest_first()).checkpoint()
    touched = {row.bucket for row in versions.select(index.bucket().alias("bucket")).distinct().collect()}
    if not touched:
        return
    indexed = index.rows(before=batch_id, buckets=touched)
    changed = _newer_versions(versions, indexed).checkpoint()
    if changed.isEmpty():
        return
    fresh = C.fact_rows(changed.drop("old_date", "known"), run_ts)
    table = _ensure_fact_table(spark, out, fresh.select(*[c for c in fresh.columns if c != "order_date"],
                                                        "order_date"))
    existing = spark.table(table)
    columns = existing.columns
    # One row per calendar day touched: bounded by the dates, not the rows.
    affected = [row.order_date for row in changed.where("known").select(F.col("old_date").alias("order_date")).union(
        fresh.select("order_date")).distinct().collect()]
    kept = (existing.where(F.col("order_date").isin(*[d for d in affected if d is not None])
                           | (F.col("order_date").isNull() & F.lit(None in affected)))
            .join(changed, existing["brand"].eqNullSafe(changed["brand"])
                  & existing["order_nk"].eqNullSafe(changed["order_id"]), "left_anti"))
    content = kept.select(*columns).unionByName(fresh.select(*columns)).checkpoint()
    content.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").insertInto(table)
    present = {r.order_date for r in content.select("order_date").distinct().collect()}
    data_cols = [c for c in columns if c != "order_date"]
    empty = ", ".join(f"CAST(NULL AS {existing.schema[c].dataType.simpleString()}) AS `{c}`" for c in data_cols)
    for day in affected:
        if day not in present:
            value = "NULL" if day is None else f"DATE'{day.isoformat()}'"
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (order_date = {value}) "
                      f"SELECT * FROM (SELECT {empty}) WHERE false")
    entries = changed.withColumn("order_date", F.to_date("order_timestamp")).select(*index.columns)
    others = indexed.join(entries, index.same_key(indexed, entries), "left_anti")
    changed_buckets = [row.bucket for row in changed.select(index.bucket().alias("bucket")).distinct().collect()]
    index.replace(others.where(index.bucket().isin(changed_buckets)).unionByName(entries).checkpoint(), batch_id)


def run_order_refresh(spark: SparkSession, folder: str, out: str, max_files_per_trigger: int | None = None,
                      run_ts=DEFAULT_RUN_TS) -> None:
    """Process every newly landed order history file, then stop; rerun with
    the same ``out`` to resume from the checkpoint."""
    ensure_checkpoint_dir(spark)
    stream = stream_landed_table(spark, folder, "order_history", ORDER_HISTORY_SCHEMA, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(lambda df, bid: refresh_batch(df, bid, out, run_ts))
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


FACT_COLUMNS = ["order_sk", "order_nk", "customer_sk", "order_timestamp", "order_date", "order_year", "order_month",
                "order_day_of_week", "total_amount", "discount_amount", "shipping_cost", "gross_revenue",
                "net_revenue", "status", "payment_method", "promo_code", "delivery_method", "fulfilment_centre",
                "item_count", "brand", "source_system", "ingest_date"]


def refreshed_fact(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/fact").select(*FACT_COLUMNS)


def incremental_order_fact_refresh_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Refresh the order fact from every order history file not yet processed."""
    target = out or run_location(spark, "fact_orders_stream")
    run_order_refresh(spark, folder, target)
    return refreshed_fact(spark, target)
