"""Reproducible shuffling of a corpus into shards of equal row count.

Rows get global numbers in id order.  A Feistel network turns a row number
into its place in the shuffled corpus: a keyed bijection on numbers of an even
bit count, repeated while the outcome lies beyond the last row (cycle
walking).  Place p is slot p // shards of shard p % shards.  Nothing is
stored: shard and slot follow from row number, row count and seed, and
``row_at`` finds the row number of any shard and slot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.operators.versioning import dense_key
from strata.sources.tables import read_table

ROUNDS = 6
ROW_OVERHEAD_BYTES = 16


def _scramble(half: np.ndarray, seed: int, turn: int) -> np.ndarray:
    """A well-mixed 64-bit function of a half, the seed and the turn."""
    x = half + np.uint64((seed * 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03 + 1) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, size: int, seed: int, inverse: bool = False) -> np.ndarray:
    """Map 0..size-1 onto itself; ``inverse`` undoes the mapping."""
    bits = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << bits) - np.uint64(1)
    out = np.asarray(numbers).astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> bits, out[walking] & mask
        for turn in range(ROUNDS):
            if inverse:
                left, right = right ^ (_scramble(left, seed, ROUNDS - 1 - turn) & mask), left
            else:
                left, right = right, left ^ (_scramble(right, seed, turn) & mask)
        out[walking] = left << bits | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def row_at(shard: int, slot: int, shards: int, size: int, seed: int) -> int:
    """The global row number (from 0) that lies in this slot of this shard."""
    return int(permute(np.array([slot * shards + shard]), size, seed, inverse=True)[0])


def shuffled_shards(df: DataFrame, id_col: str, text_col: str, shards: int, seed: int = 17) -> DataFrame:
    """Give every row a shard and a slot; shard sizes differ by one row at most.

    Returns ``id_col``, size (UTF-8 bytes of the text plus 16 for the row),
    text_crc32, row_number (from 0, in order of id, then text hash), shard and
    slot (gapless from 0 in each shard).  A null text counts as empty; rows
    with a null id come first; equal rows get neighbouring numbers and thus
    slots of their own; an empty table gives an empty result.  Only ids and
    hashes are shuffled, never texts."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    light = df.select(F.col(id_col).alias("_id"),
                      (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
                      F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_hash"))
    numbered = dense_key(light, ["_id", "_hash"], "_number")
    total = numbered.count()

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), total, seed))

    placed = numbered.withColumn("row_number", F.col("_number") - 1).withColumn("_place", place("row_number"))
    return placed.select(F.col("_id").alias(id_col), "size", "text_crc32", "row_number",
                         (F.col("_place") % shards).cast("int").alias("shard"),
                         F.floor(F.col("_place") / shards).cast("long").alias("slot"))


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shuffle all documents into 40 shards whose row counts differ by at most one."""
    placed = shuffled_shards(read_table(spark, folder, "documents"), "doc_id", "text", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "row_number")
