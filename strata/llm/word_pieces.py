"""Counting greedy word pieces with one automaton step per byte.

Greedy longest-match tokenization takes the longest vocabulary piece at each
point of a word.  Instead of retrying from there, a trie of the pieces has
failure links: when a node has no edge for the next byte, its link leads to
where matching would stand after popping the longest pieces that are now
certain, and the node knows how many those are.  Adding up these numbers gives
the length of the token sequence in linear time, without building any piece.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm.batches import Remembered, map_columns
from strata.llm.byte_bpe import RANKS_FILE, read_ranks
from strata.sources.tables import read_table

FIRST, FURTHER, NOWHERE = 0, 1, -1


class PieceCounter:
    """Counts the greedy pieces of words.

    ``pieces`` are byte strings; those with a leading space start a word, the
    others continue one."""

    def __init__(self, pieces: Iterable[bytes]):
        self.edges: dict[int, int] = {}  # node * 256 + byte: next node
        whole = [False, False]
        for piece in pieces:
            node = FIRST if piece.startswith(b" ") else FURTHER
            for byte in piece:
                node = self.edges.setdefault(node << 8 | byte, len(whole))
                if node == len(whole):
                    whole.append(False)
            whole[node] = bool(piece)
        self.link, self.popped = [NOWHERE] * len(whole), [0] * len(whole)
        children: dict[int, list[tuple[int, int]]] = {}
        for edge, node in self.edges.items():
            children.setdefault(edge >> 8, []).append((edge & 255, node))
        level = deque([FIRST, FURTHER])
        while level:
            parent = level.popleft()
            for byte, node in children.get(parent, ()):
                level.append(node)
                if whole[node]:
                    self.link[node], self.popped[node] = FURTHER, 1
                else:
                    self.link[node], self.popped[node] = self._pop(self.link[parent], self.popped[parent], byte)

    def _pop(self, node: int, count: int, byte: int) -> tuple[int, int]:
        """Follow links from ``node`` until one has an edge for ``byte``; take it."""
        while node != NOWHERE:
            onward = self.edges.get(node << 8 | byte)
            if onward is not None:
                return onward, count
            count += self.popped[node]
            node = self.link[node]
        return NOWHERE, 0

    def count(self, word: bytes) -> int:
        """Pieces of one word given without spaces; 1 (unknown) if the pieces can't spell it."""
        node, count = FIRST, 0
        for byte in b" " + word:
            node, count = self._pop(node, count, byte)
            if node == NOWHERE:
                return 1
        while node != FURTHER:
            count += self.popped[node]
            node = self.link[node]
            if node == NOWHERE:
                return 1
        return count


def piece_counts(df: DataFrame, id_col: str, text_col: str, pieces: list[bytes]) -> DataFrame:
    """Words and greedy pieces of every whole text.

    Words are parted by ASCII white space.  Returns ``id_col``, n_words and
    n_tokens, both 0 for null, empty and blank texts."""
    schema = f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, n_words long, n_tokens long"

    def start():
        counted = Remembered(PieceCounter(pieces).count)

        def work(ids, texts):
            words = [(text or b"").split() for text in texts]
            return ids, list(map(len, words)), [sum(map(counted.__getitem__, w)) for w in words]
        return work

    return map_columns(df.select(id_col, F.col(text_col).cast("binary")), schema, start)


def document_piece_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Greedy word-piece length of every document, for packing and budgets."""
    pieces = list(read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)))
    return piece_counts(read_table(spark, folder, "documents"), "doc_id", "text", pieces)
