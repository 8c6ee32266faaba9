"""Tables that incremental jobs keep up to date by key.

Rows lie in buckets of their key, so that a batch reads and replaces only the
buckets of the keys it brings.  Each bucket has two places: a batch writes to
the one that doesn't hold the bucket's latest rows.  A batch that fails at any
point thus finds the rows from before it when it runs again, and a bucket takes
at most twice its size however many batches have changed it.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from strata.sources.tables import path_exists


class KeyedTable:
    """``buckets`` is fixed when the table is first written: choose it so that
    a bucket has some hundred megabytes."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], buckets: int = 256):
        self.spark, self.path, self.keys, self.buckets = spark, f"{path}-{buckets}", list(keys), buckets
        self.columns = schema.fieldNames()
        self.schema = T.StructType(schema.fields + [T.StructField("batch_no", T.LongType()),
                                                    T.StructField("place", T.IntegerType())])

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def same_key(self, a: DataFrame, b: DataFrame) -> Column:
        """Whether two rows have equal keys, null being equal to null."""
        condition = F.lit(True)
        for key in self.keys:
            condition &= a[key].eqNullSafe(b[key])
        return condition

    def _stored(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _latest_places(self, before: int | None) -> dict[int, int]:
        """For each bucket the place with its latest rows, of batches below ``before`` if given."""
        stored = self._stored().select("place", "batch_no")
        if before is not None:
            stored = stored.where(F.col("batch_no") < before)
        latest = stored.groupBy(F.floor(F.col("place") / 2).cast("int").alias("bucket")).agg(
            F.max_by("place", "batch_no").alias("place"))
        return {row.bucket: row.place for row in latest.collect()}  # one row for each bucket at most

    def rows(self, before: int | None = None, buckets: Collection[int] | None = None) -> DataFrame:
        """The table's rows, of some buckets only and as before some batch if given."""
        places = [place for bucket, place in self._latest_places(before).items() if buckets is None or bucket in buckets]
        return self._stored().where(F.col("place").isin(places)).select(*self.columns)

    def replace(self, rows: DataFrame, batch_no: int) -> None:
        """Make ``rows`` the whole content of all buckets that they fall in."""
        filled = sorted(self._latest_places(batch_no).values())
        free = 2 * self.bucket() + F.when((2 * self.bucket()).isin(filled), 1).otherwise(0)
        (rows.select(*self.columns, F.lit(batch_no).cast("long").alias("batch_no"), free.cast("int").alias("place"))
         .hint("rebalance", "place").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("place").parquet(self.path))
