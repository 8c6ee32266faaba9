"""Writing tables: curated overwrites, raw appends, manifests and read-back.

Output goes to a shared folder that the cluster names: ``spark.checkpoint.dir``
(also used to cut lineage).  A session on one machine may leave it unset and
use the SQL warehouse directory; on a cluster that folder could be local to
each machine, so the setting is required there.  Each run of a
job writes under a fresh run folder unless the caller passes an explicit
location, so concurrent or repeated runs never clobber each other.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: spark.checkpoint.dir, or on a single machine the SQL warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        checkpoint = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = checkpoint.get() if checkpoint.isDefined() else None
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that all machines share: "
                               "jobs write their tables and checkpoints there.")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() has a shared folder; keeps one already set."""
    checkpoint = spark.sparkContext._jsc.sc().getCheckpointDir()
    if checkpoint.isDefined():
        return checkpoint.get()
    root = spark.conf.get("spark.checkpoint.dir", None) or f"{shared_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_location(spark: SparkSession, name: str) -> str:
    """A new folder for one run of the job ``name`` under the shared root."""
    return f"{shared_root(spark)}/strata/{name}/run-{uuid.uuid4().hex[:12]}"


def _partitioned(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Before a partitioned write, cluster rows by the partition columns so each
    task writes few partition folders (not one file per task and value).  The
    rebalance hint lets adaptive execution split a hot partition value over
    several tasks and merge small ones, so output files stay evenly sized."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None,
              fmt: str = "parquet", dynamic: bool = False) -> None:
    """Replace a curated table.  With ``dynamic`` only the partitions present in
    ``df`` are replaced (the rest of the table stays)."""
    writer = _partitioned(df, partition_by).write.format(fmt).mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def overwrite_unless_empty(df: DataFrame, path: str, partition_by: list[str] | None = None,
                           fmt: str = "parquet") -> bool:
    """Replace a curated table, but leave the old one in place when ``df`` is
    empty.  Returns True when it wrote."""
    if df.isEmpty():
        return False
    overwrite(df, path, partition_by, fmt)
    return True


def append(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Append to a raw table (one folder per partition value)."""
    writer = _partitioned(df, partition_by).write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def fitted(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of a declared schema, in its order and types: further columns
    are left out, missing ones null, and values that don't fit their type null."""
    return df.select(*[(F.col(f.name).try_cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType))
                       .alias(f.name) for f in schema])


def append_run(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Append one run's rows to a table under a run id of their own, and return
    just these rows as written; rows of earlier runs stay in the table."""
    run = uuid.uuid4().hex
    tagged = df.withColumn("run_id", F.lit(run))
    append(tagged, path, partition_by)
    # The given schema also fits folders that hold no file yet.
    back = df.sparkSession.read.schema(tagged.schema).parquet(path)
    return back.where(F.col("run_id") == run).select(*df.columns)


def read_back(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def publish(df: DataFrame, name: str, path: str | None = None, partition_by: list[str] | None = None,
            mode: str = "overwrite", fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as the table ``name`` (to ``path``, else a fresh run folder
    under the shared root) and return the table as read back.  Column order
    is restored after reading, since partition columns come back last."""
    spark = df.sparkSession
    target = path or run_location(spark, name)
    columns = df.columns
    writer = _partitioned(df, partition_by).write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    # The schema keeps the types of partition values, and fits folders without any file.
    return spark.read.schema(df.schema).format(fmt).load(target).select(*columns)
