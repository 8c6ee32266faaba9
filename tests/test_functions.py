"""Column helpers on small rows built here, odd ones included."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from strata.functions.dates import epoch_to_timestamp_ntz, ingest_timestamp, weekday_sunday0
from strata.functions.jsonx import is_json_array, is_json_document, is_json_object
from strata.functions.keys import record_hash, surrogate_key
from strata.functions.ratios import ratio


def test_json_validity(spark):
    texts = ['{"a":1,"a":2}', '{"a":1} x', '{"a":', ' {"b":[1,2]} ', '[1]', '[1', '3', '"s"', '', None]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [(r["obj"], r["arr"], r["doc"]) for r in df.select(
        is_json_object("p").alias("obj"), is_json_array("p").alias("arr"), is_json_document("p").alias("doc")).collect()]
    assert got == [(True, False, True), (False, False, False), (False, False, False), (True, False, True),
                   (False, True, True), (False, False, False), (False, False, True), (False, False, True),
                   (False, False, False), (False, False, False)]


def test_keys_and_hashes(spark):
    df = spark.createDataFrame([("1", "A"), (None, "A")], "id string, brand string")
    rows = df.select(surrogate_key("id", "brand").alias("sk"), record_hash("id", "brand").alias("h")).collect()
    assert rows[0]["sk"] == hashlib.md5(b"1|A").hexdigest()
    assert rows[1]["sk"] is None
    assert rows[0]["h"] == hashlib.md5(b"1|A").hexdigest()
    assert rows[1]["h"] == hashlib.md5(b"|A").hexdigest()


def test_ratio_half_up_and_zero_divisor(spark):
    df = spark.createDataFrame([(1, 8), (1, 0), (None, 3)], "n int, d int")
    got = [r["r"] for r in df.select(ratio(F.col("n").cast("decimal(10,2)"),
                                           F.col("d").cast("decimal(10,2)"), 2).alias("r")).collect()]
    assert got == [0.13, None, None]


def test_dates(spark):
    df = spark.createDataFrame([("2025-01-05T07:45:44+00:00", 0, dt.date(2025, 1, 5))], "t string, e long, d date")
    r = df.select(ingest_timestamp("t").alias("ts"), epoch_to_timestamp_ntz("e").alias("ep"),
                  weekday_sunday0("d").alias("wd")).first()
    assert r["ts"] == dt.datetime(2025, 1, 5, 7, 45, 44)
    assert r["ep"] == dt.datetime(1970, 1, 1)
    assert r["wd"] == 0
