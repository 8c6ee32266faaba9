from pyspark.sql import functions as F

from strata.operators.versioning import version_history


def test_large_keys_are_numbered_by_many_tasks(spark):
    """Two thirds of the rows belong to two keys, one of them null; some rows share their time."""
    rows = spark.range(600_000).select(
        F.when(F.col("id") % 3 == 0, None).when(F.col("id") % 3 == 1, F.lit(-1)).otherwise(F.col("id") % 1000).alias("key"),
        F.lit("A").alias("brand"), F.pmod(F.xxhash64("id"), F.lit(50_000)).alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("hash"))
    order = [F.col("day").desc_nulls_first(), F.col("hash").asc()]
    split = version_history(rows, ["brand", "key"], order, rows_per_task=10_000)
    whole = version_history(rows, ["brand", "key"], order)
    assert split.columns == whole.columns and split.dtypes == whole.dtypes

    def digest(df):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()

    assert digest(split) == digest(whole)
    most = split.where("key IS NULL").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert most <= 100_000


def test_empty_and_tied_rows(spark):
    rows = spark.createDataFrame([(None, 1), (None, 1), (None, 2), (7, 1)], "key int, day int")
    order = [F.col("day").desc()]
    assert version_history(rows.limit(0), ["key"], order, rows_per_task=1).collect() == []
    got = sorted(map(tuple, version_history(rows, ["key"], order, rows_per_task=1).collect()), key=repr)
    assert got == [(7, 1, 1, 1, True), (None, 1, 2, 3, False), (None, 1, 3, 3, False), (None, 2, 1, 3, True)]
