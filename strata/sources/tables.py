"""Reading the landed tables.

Landed tables live as ``<folder>/<name>.parquet``.  Reads are lazy: Catalyst
prunes columns and pushes filters into the Parquet scan, so a job that needs
two columns of a wide table only reads those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one landed table.  With ``schema`` given, a missing table reads as
    an empty DataFrame of that schema instead of failing."""
    path = table_path(folder, name)
    if schema is not None:
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path)
    return spark.read.parquet(path)
