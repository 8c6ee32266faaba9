"""Incremental landing of weather responses into the raw weather envelope.

Each run reads only response files that arrived since the last run (the
query checkpoint remembers processed files), flattens their hourly grids and
appends the records to the envelope through the file sink, whose commit log
makes every record land exactly once across runs, restarts and retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.plans import feeds as FD
from strata.sources.envelope import from_envelope, to_envelope
from strata.sources.sinks import run_location
from strata.streaming.sources import FEED_PAYLOADS_SCHEMA, stream_landed_table


def run_weather_landing(spark: SparkSession, folder: str, out: str, max_files_per_trigger: int | None = None,
                        schema: T.StructType | None = None) -> None:
    """Process every newly landed response file, then stop.  ``out`` holds
    the envelope (``out/data``, partitioned by ingest_date) and the query
    checkpoint (``out/_checkpoint``); rerun with the same ``out`` to resume."""
    stream = stream_landed_table(spark, folder, "feed_payloads", schema or FEED_PAYLOADS_SCHEMA,
                                 max_files_per_trigger)
    envelope = to_envelope(FD.weather_grid(stream))
    query = (envelope.writeStream.format("parquet").partitionBy("ingest_date")
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True)
             .start(f"{out}/data"))
    query.awaitTermination()


def landed_weather_records(spark: SparkSession, out: str, record_schema: T.StructType) -> DataFrame:
    """The records committed to the envelope so far."""
    return from_envelope(spark.read.parquet(f"{out}/data"), record_schema)


def weather_record_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], FEED_PAYLOADS_SCHEMA)
    fields = FD.weather_grid(empty).schema.fields
    return T.StructType([f for f in fields if f.name != "ingest_date"])


def incremental_weather_ingest_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land all weather responses not yet processed and return the envelope's records."""
    target = out or run_location(spark, "rdl_weather_stream")
    run_weather_landing(spark, folder, target)
    schema = weather_record_schema(spark)
    columns = [f.name for f in FD.weather_grid(spark.createDataFrame([], FEED_PAYLOADS_SCHEMA)).schema]
    return landed_weather_records(spark, target, schema).select(*columns)
