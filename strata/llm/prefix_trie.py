"""The trie of all conversation beginnings: which turns several conversations share.

Each conversation becomes a path, its turns' hashes one after the other.  In
sorted order, conversations with a common beginning are neighbours, and how
many turns neighbours share (their LCP) is all that is needed: with union-find,
neighbours are joined in descending order of shared turns, and each join makes
a node where the trie branches.

This happens in blocks of sorted paths.  A block can't know all of a node that
its first or last path runs through, as the neighbouring blocks may hold more
of it.  So it returns these two paths with what hangs on them, everything else
of the block being finished, and the blocks' paths are joined in the same way,
until one block is left.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, functions as F

from strata.llm.batches import map_stream
from strata.sources.sinks import ensure_checkpoint_dir

TURN_BYTES = 20  # of a path for each turn: the hash, then the text's size in the last four
BLOCK_PATHS = 4000
BLOCK_BYTES = 32 << 20
PIECE_IDS = 10_000

# What hangs on a path: for some of its depths the conversations (count and smallest id), children,
# leaves and saved bytes beyond those of the path itself, and the digest of the ids ending there.
HANGING = ("depths array<int>, convs array<long>, lows array<long>, children array<long>, leaves array<long>, "
           "saved array<long>, ends array<string>")
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, node_key binary, parent_key binary")
NO_NODE, NO_PATH = (None,) * 10, (None,) * 8


def _shared_turns(a: bytes, b: bytes) -> int:
    turns = min(len(a), len(b)) // TURN_BYTES
    at = 0
    while at < turns and a[at * TURN_BYTES : (at + 1) * TURN_BYTES] == b[at * TURN_BYTES : (at + 1) * TURN_BYTES]:
        at += 1
    return at


def _keys(path: bytes) -> list[bytes]:
    """A key for each beginning of a path, the empty one included."""
    digest = hashlib.md5()
    keys = [digest.digest()]
    for at in range(0, len(path), TURN_BYTES):
        digest.update(path[at : at + TURN_BYTES])
        keys.append(digest.digest())
    return keys


class _Block:
    """Sorted different paths with what hangs on them, joined to a forest."""

    def __init__(self, rows: list[tuple], keyed: bool, last: bool):
        self.paths = [row[0] for row in rows]
        self.keyed, self.outer = keyed, () if last else (0, len(rows) - 1)
        self.root_of = list(range(len(rows)))
        self.starting, self.joins, self.hanging = defaultdict(list), defaultdict(list), defaultdict(list)
        for n, (path, *columns) in enumerate(rows):
            self.starting[len(path) // TURN_BYTES].append(n)
            for depth, *values in zip(*columns, strict=True):
                self.hanging[depth].append((n, values))
            if n:
                self.joins[_shared_turns(self.paths[n - 1], path)].append(n)
        # Of each component: conversations, smallest id, children, leaves, saved bytes, digest of the ids ending here.
        self.sums = [[0, None, 0, 0, 0, None] for _ in rows]
        self.waiting: list[list[tuple]] = [[] for _ in rows]  # nodes without their parent's id
        self.keys: dict[int, list[bytes]] = {}

    def key(self, n: int, depth: int) -> bytes:
        if n not in self.keys:
            self.keys[n] = _keys(self.paths[n])
        return self.keys[n][depth]

    def root(self, n: int) -> int:
        while self.root_of[n] != n:
            self.root_of[n] = n = self.root_of[self.root_of[n]]
        return n

    def add(self, n: int, values: list) -> None:
        sums = self.sums[n]
        for at in (0, 2, 3, 4):
            sums[at] += values[at]
        if values[1] is not None:
            sums[1] = values[1] if sums[1] is None else min(sums[1], values[1])
        sums[5] = sums[5] or values[5]

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if len(self.waiting[a]) < len(self.waiting[b]):
            a, b = b, a
        self.root_of[b] = a
        self.add(a, self.sums[b])
        self.waiting[a] += self.waiting[b]
        self.sums[b], self.waiting[b] = [], []

    def nodes(self) -> Iterator[tuple]:
        """The finished nodes, then the outer paths with what hangs on them."""
        left: dict[int, list[tuple]] = {n: [] for n in self.outer}
        active: list[int] = []
        for depth in range(max(self.starting), -1, -1):
            active += self.starting.get(depth, ())
            for n in self.joins.get(depth, ()):
                self.join(n - 1, n)
            for n, values in self.hanging.get(depth, ()):
                self.add(self.root(n), values)
            active = [n for n in active if self.root_of[n] == n]
            outer = {self.root(n): n for n in reversed(self.outer)}
            for n in active:
                sums = self.sums[n]
                if n in outer:
                    yield from ((*node[:2], None, *node[2:], self.key(outer[n], depth)) for node in self.waiting[n])
                    if any(sums):
                        left[outer[n]].append((depth, *sums))
                    self.sums[n], self.waiting[n] = [0, None, 0, 0, 0, None], []
                    continue
                convs, low, children, leaves, saved, ends = sums
                if depth:
                    size = self.paths[n][depth * TURN_BYTES - 4 : depth * TURN_BYTES]
                    saved += (convs - 1) * int.from_bytes(size)
                leaves = leaves if children else 1
                yield from ((*node[:2], low, *node[2:], None) for node in self.waiting[n])
                self.waiting[n] = [(low, depth, convs, children, leaves, saved, ends,
                                    self.key(n, depth) if self.keyed else None)]
                self.sums[n] = [convs, low, 1, leaves, saved, None]
        for n in active:
            yield from ((*node[:2], None, *node[2:], None) for node in self.waiting[n])
        for n, hanging in left.items():
            if hanging:
                yield (*NO_NODE, self.paths[n], *map(list, zip(*hanging, strict=True)))


def _joined(paths: DataFrame, pass_no: int, last: bool) -> DataFrame:
    """Finished nodes and the outer paths of each block; ``paths`` is sorted within its partitions."""
    def run(stream: Iterator[tuple]) -> Iterator[tuple]:
        rows, size = [], 0
        for row in stream:
            rows.append(row)
            size += len(row[0])
            if not last and (len(rows) == BLOCK_PATHS << pass_no or size > BLOCK_BYTES << pass_no):
                yield from emit(rows)
                rows, size = [], 0
        if rows:
            yield from emit(rows)

    def emit(rows: list[tuple]) -> Iterator[tuple]:
        return (row if len(row) > 10 else (*row, *NO_PATH) for row in _Block(rows, pass_no > 0, last).nodes())

    return map_stream(paths, f"{NODES}, path binary, {HANGING}", run)


def _id_pieces(stream: Iterator[tuple]) -> Iterator[tuple]:
    """Conversations of equal path, some thousand ids at a time."""
    for path, rows in itertools.groupby(stream, lambda row: row[0]):
        for some in itertools.batched(rows, PIECE_IDS):
            yield path, some[0][1], len(some), ",".join(str(conv) for _, conv in some)


def _different_paths(stream: Iterator[tuple]) -> Iterator[tuple]:
    """Each path once, with the digest of all its ids."""
    for path, pieces in itertools.groupby(stream, lambda row: row[0]):
        low, count, digest = None, 0, hashlib.sha256()
        for _, first, ids, text in pieces:
            digest.update(f"{',' if count else ''}{text}".encode())
            low, count = first if low is None else low, count + ids
        yield path, [len(path) // TURN_BYTES], [count], [low], [0], [0], [0], [digest.hexdigest()]


def conversation_trie(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str,
                      conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning (role and text of the first d turns) of the conversations.

    Returns conv_id (the smallest that begins so), depth (d), parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens (bytes that need not be stored or
    processed again, in the node and all below) and ends_sha256 (of the ids of
    the conversations that end here, ascending, joined by commas).

    Turns are taken in the order of ``turn_col``, null first, ties by role and
    text; null roles and texts count as empty.  Ids are whole numbers; turns
    without one belong to no conversation.  ``conversations`` may name further
    ids in ``conv_col``: those without turns end at the root.  Without any
    conversation there are no nodes.  One conversation's hashes must fit in a task."""
    ensure_checkpoint_dir(turns.sparkSession)
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in (role_col, text_col))
    turn = F.concat(F.md5(F.concat(F.length(role), F.lit(":"), role, text).cast("binary")),
                    F.lpad(F.hex(F.octet_length(text).cast("long")), 8, "0"))
    rows = turns.select(F.col(conv_col).cast("long").alias("conv"), F.struct(
        F.col(turn_col).alias("turn"), F.xxhash64(role, text).alias("tie"), turn.alias("hash")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv")).distinct(),
                                allowMissingColumns=True)
    path = F.unhex(F.array_join(F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["hash"]), ""))
    paths = rows.where("conv IS NOT NULL").groupBy("conv").agg(path.alias("path")).select("path", "conv").checkpoint()

    # Ids of many equal conversations are first joined in parts, so that no task gets them all as rows.
    sorted_ids = paths.repartitionByRange("path", "conv").sortWithinPartitions("path", "conv")
    pieces = map_stream(sorted_ids, "path binary, low long, ids long, text string", _id_pieces).checkpoint()
    sorted_pieces = pieces.repartitionByRange("path").sortWithinPartitions("path", "low")
    paths = map_stream(sorted_pieces, f"path binary, {HANGING}", _different_paths).checkpoint()

    finished = []
    for pass_no in itertools.count():
        # Blocks double with each pass, so that there is one left in the end however long the paths are.
        count, size = paths.count(), BLOCK_PATHS << pass_no
        last = count <= size
        if last:
            paths = paths.repartition(1).sortWithinPartitions("path")
        elif pass_no:
            paths = paths.repartitionByRange(math.ceil(count / size), "path").sortWithinPartitions("path")
        joined = _joined(paths, pass_no, last).checkpoint()
        finished.append(joined.where("conv_id IS NOT NULL").drop("path", *HANGING_COLUMNS))
        if last:
            break
        paths = joined.where("path IS NOT NULL").select("path", *HANGING_COLUMNS)

    nodes = finished[0]
    for more in finished[1:]:
        nodes = nodes.unionByName(more)
    if len(finished) > 1:
        # Nodes below an outer path learn their parent's smallest conversation from the block that finished it.
        parents = nodes.where("node_key IS NOT NULL").select(
            F.col("node_key").alias("parent_key"), F.col("conv_id").alias("parent_conv"))
        below = nodes.where("parent_key IS NOT NULL").join(parents, "parent_key")
        nodes = nodes.where("parent_key IS NULL").unionByName(
            below.withColumn("parent_conv_id", F.col("parent_conv")).select(*nodes.columns))
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


HANGING_COLUMNS = [column.split()[0] for column in HANGING.split(", ")]
