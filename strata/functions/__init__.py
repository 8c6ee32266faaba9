"""Column-expression helpers.  Everything here returns a Column, so it stays
inside Spark's generated code; nothing here runs Python per row."""

from strata.functions.keys import date_key, record_hash, surrogate_key
from strata.functions.ratios import ratio, round_half_up
from strata.functions.dates import ingest_timestamp, weekday_sunday0, epoch_to_timestamp_ntz
from strata.functions.jsonx import is_json_object, is_json_document
from strata.functions.geo import haversine_km

__all__ = [
    "date_key", "record_hash", "surrogate_key", "ratio", "round_half_up",
    "ingest_timestamp", "weekday_sunday0", "epoch_to_timestamp_ntz",
    "is_json_object", "is_json_document", "haversine_km",
]
