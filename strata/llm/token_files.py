"""Token ids of a corpus as compressed files with random access.

Documents are encoded in id order and their ids written in blocks.  Each block
is compressed as a grammar (Re-Pair): frequent neighbouring ids become one new
symbol with a rule, again and again, also for pairs of new symbols.  A block
holds its rules, how many ids each rule stands for, the symbols left over, and
the documents with their lengths.  The lengths alone tell where a document's
ids lie, so only the symbols that cover them are expanded.

The files are a Parquet folder with one row for each block.  Spark commits
them, so that a lost executor leaves neither missing nor doubled blocks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from strata.llm.batches import map_stream
from strata.llm.byte_bpe import SPLIT
from strata.sources.sinks import run_location
from strata.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK_CHARS = 1 << 21
LEAST_USES = 12  # a pair must stand this often in a block to get a rule
SLOTS_LOG2 = 15  # at most this many (as a power of two) rules a pass
# Up to here all Unicode versions agree on what is a letter, so both tokenizer libraries cut alike.
LAST_COMMON_LETTER = "\u0556"


def text_encoder(path: str) -> Callable[[str], bytes]:
    """A function that gives a text's ids, packed as little-endian unsigned 32-bit integers.

    The file holds a byte-level tokenizer whose ids follow the order of its
    merges.  Most texts take a faster library with the file's vocabulary; those
    on which the two could differ take the file's own.  Special tokens in a text
    are ordinary text."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Byte-level vocabularies show each byte as a printable character: itself, or the next free one from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    byte_of = {chr(byte): byte for byte in shown} | {chr(256 + n): byte for n, byte in enumerate(hidden)}
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in tokenizer.get_vocab().items()
             if token not in special}
    # Without blanks in a row the pattern needs no look-ahead, which takes a third of the time.
    fast = Encoding("single blanks", pat_str=SPLIT.replace(r"|\s+(?!\S)", ""), mergeable_ranks=ranks, special_tokens={})
    unsure = re.compile(r"\s\s").search, re.compile(f"[^\0-{LAST_COMMON_LETTER}]").search

    def encode(text: str) -> bytes:
        own = unsure[0](text) or not text.isascii() and unsure[1](text)
        ids = tokenizer.encode(text, add_special_tokens=False).ids if own else fast.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()

    return encode


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The grammar of a block of ids: the first rule's symbol, the rules as pairs of
    symbols, the number of ids that each stands for, and the symbols left over."""
    base = int(ids.max()) + 1 if len(ids) else 0
    symbols, rules = ids.astype("<u4"), np.empty((0, 2), "<u4")
    lengths = np.ones(base, "<i8")
    while len(symbols) > 1:
        pairs = symbols[:-1].astype("u8") << np.uint64(32) | symbols[1:]
        ordered = np.sort(pairs)
        starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        uses = np.diff(starts, append=len(ordered))
        # The most frequent pair of each slot gets a rule; others may in the next pass.
        order = np.argsort(uses[uses >= LEAST_USES], kind="stable")
        frequent = ordered[starts[uses >= LEAST_USES]][order]
        table = np.zeros(1 << SLOTS_LOG2, "u8")
        used = np.zeros(1 << SLOTS_LOG2, bool)
        table[_slot(frequent)], used[_slot(frequent)] = frequent, True
        slots = _slot(pairs)
        found = np.flatnonzero((table[slots] == pairs) & used[slots])
        # Where found pairs overlap, every other one is replaced.
        run = np.concatenate(([True], np.diff(found) != 1))[: len(found)]
        run_start = np.maximum.accumulate(np.where(run, np.arange(len(found)), 0))
        found = found[(np.arange(len(found)) - run_start) % 2 == 0]
        if len(found) < len(symbols) // 20 or not len(found):
            break
        chosen, number = np.unique(slots[found], return_inverse=True)
        new = np.stack([table[chosen] >> np.uint64(32), table[chosen] & np.uint64(0xFFFFFFFF)], axis=1).astype("<u4")
        symbols[found] = base + len(rules) + number
        symbols = np.delete(symbols, found + 1)
        rules = np.concatenate([rules, new])
        lengths = np.concatenate([lengths, lengths[new].sum(axis=1)])
    return base, rules, lengths[base:].astype("<u4"), symbols


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOTS_LOG2)).astype(np.int64)


def expand(base: int, rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray,
           first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from number ``first`` up to ``last`` (exclusive) of a compressed block.

    Only the symbols that cover them are expanded."""
    sizes = np.ones(len(symbols), np.int64)
    ruled = symbols >= base
    sizes[ruled] = lengths[symbols[ruled] - base]
    ends = np.cumsum(sizes)
    last = int(ends[-1]) if last is None and len(ends) else last or 0
    from_symbol, to_symbol = np.searchsorted(ends, first, "right"), np.searchsorted(ends, last, "left") + 1
    part = symbols[from_symbol:to_symbol]
    skipped = first - (int(ends[from_symbol - 1]) if from_symbol else 0)
    while (ruled := part >= base).any():
        # Each symbol with a rule is doubled, then both places take its halves.
        places = np.arange(len(part)) + np.cumsum(ruled) - ruled
        wider = np.empty(len(part) + int(ruled.sum()), "<u4")
        wider[places] = part
        pairs = rules[part[ruled] - base]
        wider[places[ruled]], wider[places[ruled] + 1] = pairs[:, 0], pairs[:, 1]
        part = wider
    return part[skipped : skipped + last - first]


def write_token_files(df: DataFrame, id_col: str, text_col: str, folder: str, tokenizer_file: str,
                      end_id: int | None = END_ID, block_chars: int = BLOCK_CHARS) -> None:
    """Encode every whole text and write the ids under ``folder`` in ascending id order.

    Null texts count as empty; rows without an id come first; rows with equal
    ids follow each other by text hash.  ``end_id`` is added to each document.
    A document is never split: a block ends with the document that fills it.
    An empty table gives a folder without blocks."""
    id_type = df.schema[id_col].dataType.simpleString()
    schema = (f"shard int, start_in_shard long, n_ids long, ids array<{id_type}>, lengths array<long>, "
              "first_rule int, rules binary, rule_lengths binary, symbols binary")
    ordered = (df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
               .withColumn("hash", F.xxhash64("text")).repartitionByRange("id", "hash")
               .sortWithinPartitions("id", "hash").select("id", "text"))

    def write(stream: Iterator[tuple]) -> Iterator[tuple]:
        encode, shard, start = text_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

        def packed(ids: list, texts: list[str]) -> tuple:
            encoded = [encode(text) + end for text in texts]
            first_rule, rules, lengths, symbols = compress(np.frombuffer(b"".join(encoded), "<u4"))
            return (shard, start, sum(map(len, encoded)) // 4, ids, [len(tokens) // 4 for tokens in encoded],
                    first_rule, rules.tobytes(), lengths.tobytes(), symbols.tobytes())

        ids, texts, size = [], [], 0
        for key, text in stream:
            ids.append(key)
            texts.append(text)
            size += len(text)
            if size >= block_chars:
                yield (block := packed(ids, texts))
                ids, texts, size, start = [], [], 0, start + block[2]
        if ids:
            yield packed(ids, texts)

    map_stream(ordered, schema, write, rows_per_batch=1).write.parquet(folder)


def read_documents(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of the files under ``folder``: id, start (ids of all documents
    before it) and token_ids, packed as little-endian unsigned 32-bit integers."""
    blocks = spark.read.parquet(folder)
    # One row for each writing task, so this table is small.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("in_shard")).select(
        "shard", (F.sum("in_shard").over(Window.orderBy("shard")) - F.col("in_shard")).alias("shard_start"))
    id_type = blocks.schema["ids"].dataType.elementType.simpleString()

    def read(stream: Iterator[tuple]) -> Iterator[tuple]:
        for start, ids, lengths, base, rules, rule_lengths, symbols in stream:
            tokens = expand(base, np.frombuffer(rules, "<u4").reshape(-1, 2), np.frombuffer(rule_lengths, "<u4"),
                            np.frombuffer(symbols, "<u4"))
            at = 0
            for key, length in zip(ids, lengths, strict=True):
                yield key, start + at, tokens[at : at + length].tobytes()
                at += length

    columns = [F.col("shard_start") + F.col("start_in_shard"), "ids", "lengths", "first_rule", "rules", "rule_lengths", "symbols"]
    return map_stream(blocks.join(F.broadcast(shards), "shard").select(*columns),
                      f"`{id_col}` {id_type}, start long, token_ids binary", read)


def tokens_at(spark: SparkSession, folder: str, id_col_value, first: int = 0, count: int | None = None) -> list[int]:
    """Some ids of one document, by random access: only its block is read, and of
    that only the symbols around these ids are expanded.  Unknown ids give none."""
    blocks = spark.read.parquet(folder)
    row = blocks.where(F.array_contains("ids", F.lit(id_col_value))).first()
    if row is None:
        return []
    place = row.ids.index(id_col_value)
    start = sum(row.lengths[:place])
    first = min(first, row.lengths[place])
    last = row.lengths[place] if count is None else min(first + count, row.lengths[place])
    return expand(row.first_rule, np.frombuffer(row.rules, "<u4").reshape(-1, 2),
                  np.frombuffer(row.rule_lengths, "<u4"), np.frombuffer(row.symbols, "<u4"),
                  start + first, start + last).tolist()


def document_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents and list what the files hold of each."""
    files = run_location(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), "doc_id", "text", files,
                      os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_documents(spark, files).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))
