"""Loading configured sources into one raw history table for each brand and dataset.

What to load is a list of entries.  Each landed table is read once for all its
entries: rows are matched with the entries and written to the folders of their
target tables in one pass.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.plans.brands import BRANDS
from strata.sources.sinks import publish, run_location
from strata.sources.tables import read_table


class Entry(NamedTuple):
    source: str
    brand: str
    dataset: str

    @property
    def target(self) -> str:
        return f"rdl_{self.source}.{self.brand.lower().replace(' ', '_')}_{self.dataset}_history"


# Where each dataset lands: table, and the column and value that tell its rows ("" stands for the entry's source).
LANDED = {
    "customers": ("customer_history", "source_system", ""),
    "products": ("product_history", "source_system", ""),
    "orders": ("order_history", "source_system", ""),
    "meta_ads": ("marketing_feed", "feed", "meta"),
    "google_ads": ("marketing_feed", "feed", "google"),
    "tiktok_ads": ("marketing_feed", "feed", "tiktok"),
    "email_campaigns": ("marketing_feed", "feed", "email"),
    "influencer_posts": ("marketing_feed", "feed", "influencer"),
    "ga4_sessions": ("web_sessions", None, None),
}
SHOP_DATASETS = ["customers", "products", "orders", "order_items"]
MARKETING_DATASETS = ["meta_ads", "google_ads", "tiktok_ads", "ga4_sessions", "email_campaigns", "influencer_posts"]
ENTRIES = [Entry(system, brand, dataset) for brand, system, _, _ in BRANDS for dataset in SHOP_DATASETS] + [
    Entry("marketing", brand, dataset) for brand, *_ in BRANDS for dataset in MARKETING_DATASETS]


def load_sources(spark: SparkSession, folder: str, entries: Iterable[tuple[str, str, str]] = ENTRIES,
                 out: str | None = None) -> DataFrame:
    """Write each entry's landed rows, columns as landed, to its own history table
    under ``out``, and report rows and latest ingest date for every entry.

    An entry whose dataset lands nowhere, or without rows, is reported as EMPTY."""
    entries = [Entry(*entry) for entry in entries]
    root = out or run_location(spark, "load_sources")
    by_table: dict[str, list[tuple]] = {}
    for entry in entries:
        if entry.dataset in LANDED:
            table, column, value = LANDED[entry.dataset]
            by_table.setdefault(table, []).append((entry.brand, column and (value or entry.source), entry.target))
    received = spark.createDataFrame([], "target_table string, rows_loaded bigint, latest_ingest_date date")
    for table, wanted in by_table.items():
        column = next(c for t, c, _ in LANDED.values() if t == table)
        # The configured entries are a short list: a bounded broadcast.
        targets = F.broadcast(spark.createDataFrame(wanted, "_brand string, _value string, target_table string"))
        landed = read_table(spark, folder, table)
        fits = F.col("brand") == F.col("_brand")
        if column:
            fits &= F.col(column) == F.col("_value")
        rows = landed.join(targets, fits).select(*landed.columns, "target_table")
        loaded = publish(rows, table, f"{root}/{table}", ["target_table"])
        received = received.unionByName(loaded.groupBy("target_table").agg(
            F.count(F.lit(1)).alias("rows_loaded"), F.max("ingest_date").alias("latest_ingest_date")))
    listed = spark.createDataFrame([(*e, e.target) for e in entries],
                                   "source string, brand string, dataset string, target_table string")
    return listed.join(received, "target_table", "left").select(
        "source", "brand", "dataset", "target_table",
        F.coalesce("rows_loaded", F.lit(0).cast("bigint")).alias("rows_loaded"), "latest_ingest_date",
        F.when(F.col("rows_loaded") > 0, "LOADED").otherwise("EMPTY").alias("status"))
