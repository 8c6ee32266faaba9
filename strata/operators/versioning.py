"""Record versions, latest rows, type 2 history and dense keys.

All of these partition by the business key, so the work spreads over the
cluster by key.  Where only the winning row per key is needed, the
``row_number() == 1`` pattern lets Spark insert a partial top-1 before the
shuffle (WindowGroupLimit), so a key holding a large share of the rows is cut
down on the map side and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from strata.sources.sinks import ensure_checkpoint_dir

ROWS_PER_TASK = 1_000_000  # rows of one key that a task numbers by itself


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def version_history(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    number_col: str = "row_version", count_col: str = "version_count",
                    latest_col: str = "is_latest", rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Number every row of a key 1..n in ``order`` (1 = latest), add the key's
    row count and a latest flag.  All rows are kept.

    A key with more than ``rows_per_task`` rows, such as the null id of
    unreadable records, is numbered by several tasks: each takes a range of its
    rows in ``order``, and the counts of the ranges before it give the first
    number.  Rows equal in key and ``order`` stay together."""
    by_key = Window.partitionBy(*keys)
    ordered = by_key.orderBy(*order)

    def finished(rows: DataFrame, number: Column, count: Column) -> DataFrame:
        return (rows.withColumn(number_col, number.cast("int")).withColumn(count_col, count.cast("int"))
                    .withColumn(latest_col, F.col(number_col) == 1).select(*df.columns, number_col, count_col, latest_col))

    def by_whole_keys(rows: DataFrame) -> DataFrame:
        return finished(rows, F.row_number().over(ordered), F.count(F.lit(1)).over(by_key))

    if df.count() <= rows_per_task:  # read from the files' footers
        return by_whole_keys(df)
    ensure_checkpoint_dir(df.sparkSession)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > rows_per_task).checkpoint()
    if sizes.isEmpty():
        return by_whole_keys(df)
    # One row for each large key, so at most the table's rows / rows_per_task: small enough to broadcast.
    earlier = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    large = F.broadcast(sizes.select(*[F.col(key).alias(f"_large_{key}") for key in keys], "_rows",
                                     F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    same = reduce(Column.__and__, [df[key].eqNullSafe(large[f"_large_{key}"]) for key in keys])
    placed = dense_key(df.join(large, same), [*keys, *order], "_place")
    return by_whole_keys(df.join(large, same, "left_anti")).unionByName(
        finished(placed, F.col("_place") - F.col("_before"), F.col("_rows")))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key in ``order``; other rows dropped."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def type2_history(df: DataFrame, keys: Sequence[str], order: Sequence[Column], hash_col: str,
                  time_col: str, open_end: str = "9999-12-31 00:00:00") -> DataFrame:
    """Type 2 intervals.  Rows of a key in ``order``; a row whose content hash
    equals the previous row's is an unchanged re-send and is dropped.  Each
    remaining row opens an interval that the next one closes; the last stays
    open and current.  Values A, A, B, A give three intervals."""
    w = Window.partitionBy(*keys).orderBy(*order)
    changed = (df.withColumn("_prev_hash", F.lag(hash_col).over(w))
                 .where(F.col("_prev_hash").isNull() | (F.col("_prev_hash") != F.col(hash_col)))
                 .drop("_prev_hash"))
    end = F.lit(open_end).cast("timestamp_ntz")
    next_start = F.lead(time_col).over(w)
    return (changed.withColumn("valid_from", F.col(time_col))
                   .withColumn("_next", next_start)
                   .withColumn("valid_to", F.coalesce(F.col("_next"), end))
                   .withColumn("is_current", F.col("_next").isNull())
                   .drop("_next"))


def dense_key(df: DataFrame, order_cols: Sequence[str | Column], key_col: str) -> DataFrame:
    """Dense integer keys 1..n in ``order_cols`` order (rows equal on them get neighbouring keys in any order).

    A global ``row_number`` would pull every row into one task.  Instead the
    rows are range-partitioned by the ordering columns (Spark samples the
    boundaries) and sorted within each partition; each row gets its partition
    id and its position inside the partition.  That tagging is checkpointed so
    the per-partition counts and the numbering see the same partitions; the
    counts (one small row per partition) give each partition's offset."""
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (df.repartitionByRange(*order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.col("_part").cast("bigint") * F.lit(1 << 33) + F.lit(1))
                .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # offsets holds one row per partition of ``tagged``: a bounded broadcast.
    return (tagged.join(F.broadcast(offsets), "_part")
                  .withColumn(key_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
                  .drop("_part", "_local", "_offset"))
