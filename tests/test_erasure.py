import json
import os

import pytest
from pyspark.sql import functions as F

from strata.plans import commerce, erasure
from tests.oracle import assert_same


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    assert_same(erasure.customer_data_erasure_job(spark, folder), folder, erasure.CUSTOMER_DATA_ERASURE_SQL)


def test_orders_keep_their_amounts(spark, sf0001, scratch):
    report = erasure.customer_data_erasure_job(spark, sf0001, f"{scratch}/new", days=60)
    assert report.agg(F.sum("rows_erased")).first()[0] > 0
    kept = [c for c in commerce.canonical_orders(spark.read.parquet(f"{sf0001}/order_history.parquet")).columns
            if c not in ("customer_id", "record_hash")]
    old, new = (commerce.canonical_orders(spark.read.parquet(f"{folder}/order_history.parquet")).select(kept)
                for folder in (sf0001, f"{scratch}/new"))
    assert old.exceptAll(new).isEmpty() and new.exceptAll(old).isEmpty()


def test_only_the_customer_of_erased_orders_changes(spark):
    """Made-up orders: odd spacing, escaped quotes, a number as id, a cut record and a guest."""
    note = json.dumps('said "customer_id": "c1", \\ twice')
    payloads = ['{"order_id": "1", "customer_id" :\t"c1", "customer_note": %s}' % note,
                '{"customer_id":"c2","order_id":"2"}', '{"order_id":"3","customer_id":7}', '{"order_id":"4","customer_id":"c1"',
                '{"order_id":"5","customer_id":"GUEST"}', None]
    orders = spark.createDataFrame([("Velmora", "native_commerce", p) for p in payloads],
                                   "brand string, source_system string, payload string")
    erased = spark.createDataFrame([("Velmora", "c1"), ("Velmora", "7"), ("Ashcombe", "c2")], "brand string, customer_id string")
    got = {row.payload for row in erasure.as_guest_orders(orders, erased).collect()}
    assert got == {payloads[0].replace('\t"c1"', '\t"GUEST"'), payloads[1], '{"order_id":"3","customer_id":"GUEST"}',
                   *payloads[3:]}
