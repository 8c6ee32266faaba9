"""Byte-level BPE: texts to token ids and back.

A text is cut by the tokenizer's split pattern; each piece starts as single
bytes, and the neighbouring pair whose joined bytes rank lowest is merged until
no pair has a rank.  Distinct pieces are merged once per task and remembered.
Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
import heapq
import os

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm.batches import Remembered, map_columns
from strata.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of every token's bytes; the rank is also the token's id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_ranked(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece.

    A heap holds the rank of every neighbouring pair, so that a piece of n
    bytes takes about n log n steps, however long it is.  ``ends[i]`` is where
    the part that starts at i ends, 0 once it has been merged leftwards."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    ends = list(range(1, n + 1))
    before = list(range(-1, n))
    heap = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := piece[i : i + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, left, end = heapq.heappop(heap)
        right = ends[left]
        if not right or right >= n or ends[right] != end:
            continue
        ends[left], ends[right], before[end] = end, 0, left
        if end < n and (joined := piece[left : ends[end]]) in ranks:
            heapq.heappush(heap, (ranks[joined], left, ends[end]))
        if left and (joined := piece[before[left] : end]) in ranks:
            heapq.heappush(heap, (ranks[joined], before[left], end))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : ends[at]]])
        at = ends[at]
    return ids


def encode(df: DataFrame, id_col: str, text_col: str, ranks: dict[bytes, int], pattern: str = SPLIT) -> DataFrame:
    """Token ids of every whole text, without special tokens.

    Returns ``id_col`` and token_ids, a binary of little-endian unsigned 32-bit
    integers; null and empty texts give an empty binary."""
    schema = f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, token_ids binary"

    def start():
        split = regex.compile(pattern).findall
        packed = Remembered(lambda piece: np.array(merge_ranked(piece.encode(), ranks), "<u4").tobytes())

        def work(keys, texts):
            return keys, [b"".join(map(packed.__getitem__, split(text or ""))) for text in texts]
        return work

    return map_columns(df.select(id_col, text_col), schema, start)


def decode(df: DataFrame, id_col: str, ids_col: str, ranks: dict[bytes, int]) -> DataFrame:
    """Texts from token ids as ``encode`` packs them: ``id_col``, the ids, and
    text_bytes, the joined bytes of the tokens (empty for null or no ids)."""
    schema = f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, `{ids_col}` binary, text_bytes binary"

    def start():
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token

        def work(keys, packed):
            return keys, packed, [b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))
                                  for ids in packed]
        return work

    return map_columns(df.select(id_col, ids_col), schema, start)


def token_table(df: DataFrame, id_col: str, text_col: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all texts, decode the ids, and digest both.

    Returns ``id_col``, token_ids as ``encode`` packs them, n_tokens, ids_sha256
    (of the packed ids) and decoded_sha256 (of the decoded bytes, which equal the
    text's UTF-8)."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    decoded = decode(encode(df, id_col, text_col, ranks), id_col, "token_ids", ranks)
    return decoded.select(id_col, "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("text_bytes", 256).alias("decoded_sha256"))


def encoded_and_decoded(df: DataFrame, id_col: str, text_col: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The token table without the ids: token counts and digests alone."""
    return token_table(df, id_col, text_col, tokenizer_dir).drop("token_ids")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    return encoded_and_decoded(read_table(spark, folder, "documents"), "doc_id", "text")
