"""Removing lines that many documents share.

A first pass enters each document's line hashes in two Bloom filters: lines
seen once, and lines seen again.  The filters of all tasks are combined; a
line that is not in the second filter occurs in one document only.  So only
suspected repeats are shuffled, to count their documents exactly.  The filters
grow with the number of lines up to a size that every task can hold; when a
corpus outgrows that, more lines are suspected and counted, and results stay the
same.  Very common lines, of which there can only be a few, are sent to the
documents instead of the documents' lines to them.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm.batches import map_columns, map_stream
from strata.sources.sinks import ensure_checkpoint_dir
from strata.sources.tables import read_table

BITS_PER_LINE = 16
MOST_BITS = 1 << 29  # 64 MiB a filter; also the most that is broadcast
COMMON_SHARE = 10_000  # a line with more than one in this many suspected lines is common
BLOCK_BYTES = 1 << 20
BLANKS = b" \t\n\v\f\r"


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: outer white space and the case of A-Z don't count."""
    return line.strip(BLANKS).lower()


def _keys(text: bytes | None, min_chars: int) -> set[bytes]:
    keys = set(map(line_key, (text or b"").split(b"\n"))) - {b""}
    return keys if min_chars <= 1 else {key for key in keys if len(key.decode()) >= min_chars}


def _bits(hashes: np.ndarray, bits: int, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte and bit mask of each hash in a filter; each turn uses other bits of the hash."""
    at = (hashes >> np.uint64(32 * turn)) % np.uint64(bits)
    return (at >> np.uint64(3)).astype(np.int64), np.left_shift(1, at & np.uint64(7), dtype=np.uint8, casting="unsafe")


def _holds(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([(bloom[byte] & mask) > 0
                                  for byte, mask in (_bits(hashes, 8 * len(bloom), t) for t in (0, 1))])


def _enter(bloom: np.ndarray, hashes: np.ndarray) -> None:
    for byte, mask in (_bits(hashes, 8 * len(bloom), t) for t in (0, 1)):
        np.bitwise_or.at(bloom, byte, mask)


def _hash(keys) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64)


def filter_bytes(texts: DataFrame) -> int:
    """The size of a filter for all lines of the texts: whole blocks, doubled until they suffice."""
    (text,) = texts.columns
    breaks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    lines = texts.agg(F.sum(breaks + 1)).first()[0] or 0
    size = 8 * BLOCK_BYTES
    while size < min(BITS_PER_LINE * lines, MOST_BITS):
        size *= 2
    return size // 8


def repeated_filter(texts: DataFrame, min_chars: int, size: int) -> np.ndarray:
    """A Bloom filter of ``size`` bytes that holds all line keys found in two or more documents.

    ``texts`` has one binary column.  Tasks pass on their filters in compressed
    blocks; each block number is combined as a stream, one block at a time."""
    def fill(stream: Iterator[tuple]) -> Iterator[tuple]:
        once, again = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for (text,) in stream:
            hashes = _hash(_keys(text, min_chars))
            _enter(again, hashes[_holds(once, hashes)])
            _enter(once, hashes)
        for block in range(len(once) // BLOCK_BYTES):
            part = slice(block * BLOCK_BYTES, (block + 1) * BLOCK_BYTES)
            if once[part].any():
                yield block, zlib.compress(once[part].tobytes(), 1), zlib.compress(again[part].tobytes(), 1)

    def combine(stream: Iterator[tuple]) -> Iterator[tuple]:
        at, once, again = None, None, None
        for block, more_once, more_again in stream:
            if block != at:
                if at is not None:
                    yield at, zlib.compress(again.tobytes(), 1)
                at, once, again = block, np.zeros(BLOCK_BYTES, np.uint8), np.zeros(BLOCK_BYTES, np.uint8)
            more = np.frombuffer(zlib.decompress(more_once), np.uint8)
            again |= np.frombuffer(zlib.decompress(more_again), np.uint8) | (once & more)
            once |= more
        if at is not None:
            yield at, zlib.compress(again.tobytes(), 1)

    parts = map_stream(texts, "block int, once binary, again binary", fill, rows_per_batch=4)
    whole = map_stream(parts.repartition(size // BLOCK_BYTES, "block").sortWithinPartitions("block"), "block int, again binary", combine, 4)
    bloom = np.zeros(size, np.uint8)
    for block, packed in whole.collect():  # at most MOST_BITS in all
        bloom[block * BLOCK_BYTES : (block + 1) * BLOCK_BYTES] = np.frombuffer(zlib.decompress(packed), np.uint8)
    return bloom


def drop_repeated_lines(df: DataFrame, id_col: str, text_col: str, min_docs: int = 10, min_chars: int = 1,
                        keep_first: bool = False) -> DataFrame:
    """Drop the lines whose key occurs in ``min_docs`` or more documents.

    Keys ignore outer white space and the case of A-Z, and count only from
    ``min_chars`` code points, so blank lines always stay.  With ``keep_first``
    the document with the smallest id keeps the line where it first occurs.
    Returns ``id_col``, n_lines (before), n_dropped and kept_text.  Each row
    counts as a document, repeated rows too; a null or empty text is one empty
    line; rows with a null id are kept and treated alike."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    docs = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    size = filter_bytes(df.select(F.col(text_col).cast("string").alias("text")))
    repeats = spark.sparkContext.broadcast(repeated_filter(docs.select("text"), min_chars, size))
    id_type = df.schema[id_col].dataType.simpleString()

    def suspect(stream: Iterator[tuple]) -> Iterator[tuple]:
        for key, text_hash, text in stream:
            keys = list(_keys(text, min_chars))
            for i in np.flatnonzero(_holds(repeats.value, _hash(keys))):
                yield key, text_hash, hashlib.blake2b(keys[i], digest_size=16).digest()

    # Rows are told apart by id and text hash; rows equal in both lose the same lines.
    docs = docs.withColumn("text_hash", F.xxhash64("id", "text"))
    suspects = map_stream(docs.select("id", "text_hash", "text"),
                          f"id {id_type}, text_hash long, line binary", suspect).checkpoint()
    repeated = (suspects.groupBy("line").agg(F.count(F.lit(1)).alias("docs"), F.min("id").alias("first"))
                .where(F.col("docs") >= min_docs).checkpoint())
    # At most COMMON_SHARE lines are common, so they are broadcast; no other line has many rows.
    is_common = F.col("docs") * COMMON_SHARE > suspects.count()
    common = F.broadcast(repeated.where(is_common).drop("docs"))
    found = suspects.join(common, "line").unionByName(
        suspects.join(common, "line", "left_anti").join(repeated.where(~is_common).drop("docs"), "line"))
    drops = (found.groupBy("text_hash")
             .agg(F.collect_set(F.when(F.lit(keep_first) & (F.col("id") == F.col("first")), F.lit(None))
                                .otherwise(F.col("line"))).alias("drop"),
                  F.collect_set(F.when(F.lit(keep_first) & (F.col("id") == F.col("first")),
                                       F.col("line"))).alias("keep_one")))

    def start():
        def kept(text: bytes, drop: list[bytes] | None, keep_one: list[bytes] | None) -> tuple[int, int, str]:
            lines = text.split(b"\n")
            if not drop and not keep_one:
                return len(lines), 0, text.decode()
            gone, once, left = set(drop), set(keep_one), []
            for line in lines:
                key = hashlib.blake2b(line_key(line), digest_size=16).digest()
                if key in once:
                    once.remove(key)
                    gone.add(key)
                elif key in gone:
                    continue
                left.append(line)
            return len(lines), len(lines) - len(left), b"\n".join(left).decode()

        def work(ids, texts, drops, keeps):
            return ids, *zip(*map(kept, texts, drops, keeps), strict=True)
        return work

    return map_columns(docs.join(drops, "text_hash", "left").select("id", "text", "drop", "keep_one"),
                       f"`{id_col}` {id_type}, n_lines long, n_dropped long, kept_text string", start)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop every line found in ten or more documents from all of them."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents"), "doc_id", "text")
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
