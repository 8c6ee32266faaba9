"""Streaming upkeep of the type 2 customer and product histories.

A late version can split an interval, an unchanged re-send can start one
earlier, and what a re-send meant may change when a version arrives between.
So every different version stays stored with the interval it opens, if any, and
a batch works out the intervals of just the keys it brings anew.  The result
equals a full build over all rows read so far, however they were split.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from strata.operators.versioning import type2_history
from strata.plans import commerce as C
from strata.sources.sinks import ensure_checkpoint_dir, run_location
from strata.streaming.keyed_table import KeyedTable
from strata.streaming.sources import ORDER_HISTORY_SCHEMA, stream_landed_table

VERSION = ["ingest_date", "ingest_ts", "record_hash"]
INTERVAL = ["valid_from", "valid_to", "is_current"]
ENTITIES: dict[str, tuple[str, str, Callable[[DataFrame], DataFrame]]] = {
    "customers": ("customer_history", "customer_id", C.canonical_customers),
    "products": ("product_history", "product_id", C.canonical_products),
}


def _stored_versions(spark: SparkSession, out: str, entity: str, buckets: int) -> KeyedTable:
    _, key, canonical = ENTITIES[entity]
    versions = canonical(spark.createDataFrame([], ORDER_HISTORY_SCHEMA)).schema
    interval = [T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType()),
                T.StructField("is_current", T.BooleanType())]
    return KeyedTable(spark, f"{out}/{entity}", T.StructType(versions.fields + interval), ["brand", key], buckets)


def merge_batch(batch: DataFrame, batch_id: int, out: str, entity: str, buckets: int = 256) -> None:
    """Merge landed versions into the stored intervals of their keys; ``buckets``
    must stay the same for all batches."""
    _, key, canonical = ENTITIES[entity]
    table = _stored_versions(batch.sparkSession, out, entity, buckets)
    new = canonical(batch).dropDuplicates([*table.keys, *VERSION]).checkpoint()
    touched = {row.bucket for row in new.select(table.bucket().alias("bucket")).distinct().collect()}
    if not touched:
        return
    stored = table.rows(before=batch_id, buckets=touched)
    keys = new.select(*table.keys).distinct()
    others = stored.join(keys, table.same_key(stored, keys), "left_anti")
    versions = (stored.join(keys, table.same_key(stored, keys), "left_semi").drop(*INTERVAL).unionByName(new)
                .dropDuplicates([*table.keys, *VERSION])).checkpoint()
    identity = [*table.keys, *VERSION]
    opening = type2_history(versions, table.keys, C.oldest_first(), "record_hash", "ingest_ts").select(
        *[F.col(name).alias(f"opening_{name}") for name in identity], *INTERVAL)
    same = functools.reduce(Column.__and__, [F.col(name).eqNullSafe(F.col(f"opening_{name}")) for name in identity])
    merged = versions.join(opening, same, "left").select(*table.columns)
    table.replace(others.unionByName(merged).checkpoint(), batch_id)


def merged_history(spark: SparkSession, out: str, entity: str, buckets: int = 256) -> DataFrame:
    """The type 2 table of an entity as of the last batch: one row per interval, with all columns."""
    return _stored_versions(spark, out, entity, buckets).rows().where("is_current IS NOT NULL")


def run_history_merge(spark: SparkSession, folder: str, out: str, entity: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Merge every file of the entity's history not yet processed, then stop;
    rerun with the same ``out`` to resume from the checkpoint."""
    ensure_checkpoint_dir(spark)
    stream = stream_landed_table(spark, folder, ENTITIES[entity][0], ORDER_HISTORY_SCHEMA, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, out, entity))
             .option("checkpointLocation", f"{out}/_checkpoint_{entity}").trigger(availableNow=True).start())
    query.awaitTermination()


def incremental_history_merge_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bring both type 2 histories up to date and list all their intervals."""
    target = out or run_location(spark, "type2_stream")
    parts = []
    for entity, (_, key, _) in ENTITIES.items():
        run_history_merge(spark, folder, target, entity)
        parts.append(merged_history(spark, target, entity).select(
            F.lit(entity).alias("entity"), "brand", F.col(key).alias("business_key"), "record_hash", *INTERVAL))
    return parts[0].unionByName(parts[1])
