"""Incremental jobs: several arrivals and a rerun end equal to the batch build."""

import os

import pandas as pd
import pytest

from strata.plans import commerce, feeds
from strata.streaming import history_merge, order_refresh, weather_stream


def _land(frame: pd.DataFrame, folder: str, name: str, part: int) -> None:
    frame.to_parquet(os.path.join(folder, f"{name}-{part:04d}.parquet"), index=False)


def _rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_order_refresh_equals_batch(spark, sf0001, scratch):
    history = pd.read_parquet(os.path.join(sf0001, "order_history.parquet"))
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "refresh")
    os.makedirs(landing)
    # Arrivals out of order, so later files carry late versions of earlier orders.
    shuffled = history.sample(frac=1.0, random_state=3).reset_index(drop=True)
    thirds = [shuffled.iloc[i::3] for i in range(3)]
    for part, chunk in enumerate(thirds):
        _land(chunk, landing, "order_history", part)
        order_refresh.run_order_refresh(spark, landing, out)
    order_refresh.run_order_refresh(spark, landing, out)  # nothing new: no change
    got = order_refresh.refreshed_fact(spark, out)
    batch = commerce.fact_orders(spark.createDataFrame(history))
    cols = order_refresh.FACT_COLUMNS
    assert _rows(got, cols) == _rows(batch, cols)


def test_replayed_order_batch_changes_nothing(spark, sf0001, scratch):
    history = spark.read.parquet(os.path.join(sf0001, "order_history.parquet"))
    late, early = history.where("ingest_date >= '2026-01-01'"), history.where("ingest_date < '2026-01-01'")
    order_refresh.refresh_batch(late, 0, scratch, buckets=4)
    for _ in range(2):  # a batch that failed after its work was done runs again
        order_refresh.refresh_batch(early, 1, scratch, buckets=4)
    order_refresh.refresh_batch(late, 2, scratch, buckets=4)
    cols = order_refresh.FACT_COLUMNS
    assert _rows(order_refresh.refreshed_fact(spark, scratch), cols) == _rows(commerce.fact_orders(history), cols)


@pytest.mark.parametrize("entity, full_build", [("customers", commerce.customer_type2), ("products", commerce.product_type2)])
def test_merged_history_equals_full_build_after_each_batch(spark, sf0001, scratch, entity, full_build):
    source = history_merge.ENTITIES[entity][0]
    history = pd.read_parquet(os.path.join(sf0001, f"{source}.parquet"))
    shuffled = pd.concat([history, history.head(50)]).sample(frac=1.0, random_state=4).reset_index(drop=True)
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "merged")
    os.makedirs(landing)
    for part in range(3):
        _land(shuffled.iloc[part::3], landing, source, part)
        history_merge.run_history_merge(spark, landing, out, entity)
        batch = full_build(spark.read.parquet(landing))
        assert _rows(history_merge.merged_history(spark, out, entity), batch.columns) == _rows(batch, batch.columns)


def test_late_version_splits_an_interval(spark, scratch):
    def landed(day, city):  # a made-up customer
        payload = f'{{"customer_id": "c1", "city": "{city}"}}'
        return ("Velmora", "native_commerce", pd.Timestamp(f"2025-01-{day:02d}").date(), f"2025-01-{day:02d}T05:00:00+00:00", payload)

    def cities():
        rows = history_merge.merged_history(spark, scratch, "customers", buckets=2).orderBy("valid_from").collect()
        assert [row.is_current for row in rows] == [False] * (len(rows) - 1) + [True]
        assert [row.valid_to for row in rows[:-1]] == [row.valid_from for row in rows[1:]]
        return [(row.city, row.valid_from.day) for row in rows]

    batches = [([(1, "A"), (5, "A")], [("A", 1)]), ([(3, "B")], [("A", 1), ("B", 3), ("A", 5)]),
               ([(4, "A")], [("A", 1), ("B", 3), ("A", 4)]), ([(2, "A"), (3, "B")], [("A", 1), ("B", 3), ("A", 4)])]
    for batch_id, (versions, expected) in enumerate(batches):
        batch = spark.createDataFrame([landed(*version) for version in versions], history_merge.ORDER_HISTORY_SCHEMA)
        for _ in range(2):
            history_merge.merge_batch(batch, batch_id, scratch, "customers", buckets=2)
            assert cities() == expected


def test_weather_landing_exactly_once(spark, sf0001, scratch):
    payloads = pd.read_parquet(os.path.join(sf0001, "feed_payloads.parquet"))
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "weather")
    os.makedirs(landing)
    half = len(payloads) // 2
    _land(payloads.iloc[:half], landing, "feed_payloads", 0)
    weather_stream.run_weather_landing(spark, landing, out)
    _land(payloads.iloc[half:], landing, "feed_payloads", 1)
    for _ in range(2):  # the second run finds nothing new
        weather_stream.run_weather_landing(spark, landing, out)
    schema = weather_stream.weather_record_schema(spark)
    got = weather_stream.landed_weather_records(spark, out, schema)
    batch = feeds.weather_grid(spark.read.parquet(os.path.join(sf0001, "feed_payloads.parquet")))
    cols = [f.name for f in schema.fields]
    assert got.count() == batch.count()
    assert _rows(got, cols) == _rows(batch, cols)
