"""The raw envelope: one JSON text record per row, partitioned by ingest date,
and the load manifests written beside it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from strata.functions.dates import timestamp_ntz_literal
from strata.functions.jsonx import is_json_object

ENVELOPE_SCHEMA = T.StructType([T.StructField("ingest_date", T.DateType()), T.StructField("json", T.StringType())])


def to_envelope(records: DataFrame, exclude: tuple[str, ...] = ("ingest_date",)) -> DataFrame:
    """(ingest_date, json): every other column serialised to one JSON object,
    nulls written out (not dropped) so every record carries every field."""
    cols = [c for c in records.columns if c not in exclude]
    payload = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return records.select("ingest_date", payload.alias("json"))


def from_envelope(envelope: DataFrame, schema: T.StructType) -> DataFrame:
    """Records of an envelope: malformed JSON skipped, fields by ``schema``,
    ingest_date kept."""
    ok = envelope.where(is_json_object("json"))
    return ok.select("ingest_date", F.from_json("json", schema).alias("_r")).select("_r.*", "ingest_date")


def manifest_id(source: str | Column, run_ts) -> Column:
    """SOURCE-yyyyMMddTHHmmssZ for a run time."""
    stamp = F.date_format(timestamp_ntz_literal(run_ts), "yyyyMMdd'T'HHmmss'Z'")
    src = F.lit(source) if isinstance(source, str) else source
    return F.concat(F.upper(src), F.lit("-"), stamp)


def run_manifest(records: DataFrame, source: str, run_ts, kind_col: Column | None = None,
                 extra: dict[str, Column] | None = None) -> DataFrame:
    """One audit record for a whole load: id, source, run time, total, status
    (OK, or EMPTY for no records), layer and counts per record kind.

    ``extra`` names further aggregates over the records, taken per record
    kind and summed over kinds (e.g. distinct species of a one-kind load)."""
    kind = kind_col if kind_col is not None else F.lit(source)
    extra = extra or {}
    per_kind = records.groupBy(kind.alias("record_type")).agg(
        F.count(F.lit(1)).alias("n"), *[agg.alias(name) for name, agg in extra.items()])
    # A global aggregate returns exactly one row, also for an empty load.
    summary = per_kind.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_records"),
        F.map_from_entries(F.collect_list(F.struct("record_type", "n"))).alias("record_breakdown"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in extra])
    return summary.select(
        manifest_id(source, run_ts).alias("manifest_id"), F.lit(source).alias("source"),
        timestamp_ntz_literal(run_ts).alias("run_at"), "total_records",
        F.when(F.col("total_records") > 0, "OK").otherwise("EMPTY").alias("status"),
        F.lit("RDL").alias("layer"), "record_breakdown", *extra.keys())
