"""Streaming reads of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.sources.tables import path_exists, table_path

# Declared schemas of the landed tables the streams read.  A stream is started
# with its schema rather than inferring one from whatever files exist yet.
ORDER_HISTORY_SCHEMA = T.StructType([
    T.StructField("brand", T.StringType()), T.StructField("source_system", T.StringType()),
    T.StructField("ingest_date", T.DateType()), T.StructField("ingest_time", T.StringType()),
    T.StructField("payload", T.StringType())])

FEED_PAYLOADS_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("ingest_date", T.DateType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("request", T.StringType()), T.StructField("body", T.StringType())])


def stream_landed_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a landed table: ``<folder>/<name>.parquet`` when it
    is a directory of files, else the files named ``<name>*.parquet`` directly
    in ``folder``.  Files already processed (per the query's checkpoint) are
    never read again; new files are picked up by the next run."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if path_exists(spark, path) and fs.getFileStatus(hadoop_path).isDirectory():
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").load(folder)
