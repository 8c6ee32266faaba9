"""Run parameters shared by the jobs and the session settings they expect."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession

# Default run parameters.  Jobs accept these as keyword arguments; the defaults
# make repeated runs over the same tables produce identical rows.
DEFAULT_AS_OF = _dt.date(2026, 6, 30)
DEFAULT_RUN_TS = _dt.datetime(2026, 6, 30, 6, 0, 0)

# Session settings the jobs are written for.  ANSI mode stays on (the jobs use
# try_* functions for dirty input); adaptive execution coalesces small shuffle
# partitions and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


# Single-machine sizing: one machine's data is small, so adaptive execution
# aims at smaller shuffle partitions than the cluster default (64 MB) and the
# cores stay busy, e.g. when a partitioned write fans out over many folders.
LOCAL_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4MB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
}


def local_session(app_name: str = "strata", cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local session with the recommended settings (tests, benchmarks, examples)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **LOCAL_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_recommended(spark: SparkSession) -> None:
    """Apply the session settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
