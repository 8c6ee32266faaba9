"""Linking documents whose word n-grams overlap: a Jaccard join with signature trees.

Texts with the same n-grams form one set; only different sets are compared.

*Meeting.*  Small sets show their smallest n-gram hashes, so many that two
similar sets have one of them in common for certain.  For larger sets the range
of hashes is cut into zones, a few more than two similar sets can differ in, so
similar sets agree on whole zones.  Sets that show the same hash or zone meet
under the smallest of them, their host.  Zones can agree by being empty, which
no set shows, and very large sets show 40 of their zones; at the threshold
itself a pair then misses all common ones in fewer than one of a million cases,
and closer pairs hardly ever.

*Comparing.*  In each group the sets are first held against the host.  Many
groups only have a phrase in common, so sets too few of whose n-grams occur in
any other set of the group are left out next.  The others, unless linked with
the host, look for similar sets in a signature tree: its nodes know the range of
set sizes below them, the most n-grams that a set there shares, and the OR of
the sets' token bitmaps, and are passed over when even the largest possible
overlap is too small.  Large groups are split into parts; the sets unlike the
host are then split into blocks, and each block visits each part by itself, so
no comparison holds more than one block and one part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import ceil, floor, log

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strata.llm.batches import map_stream
from strata.llm.components import components
from strata.sources.sinks import ensure_checkpoint_dir, run_location
from strata.sources.tables import read_table

SMALL_SET = 40  # the most n-grams of sets that meet by single hashes
ZONES_SHOWN = 40
SIZE_STEP = 1.5
BITMAP_BITS = 1024
LEAF_SETS = 32
PART_BYTES = 24 << 20  # text of one part of a group, and of one block of visitors


HALF = np.uint64(33)
FACTORS = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)


def _mix(values: np.ndarray) -> np.ndarray:
    for factor in FACTORS:
        values = (values ^ (values >> HALF)) * factor
    return values ^ (values >> HALF)


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def _distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; sorting whole arrays is much faster than ``np.unique``."""
    values = np.sort(values)
    return values[_changes(values)]


def _numbers(count: int, seed: int) -> np.ndarray:
    """Fixed odd numbers with evenly spread bits."""
    return _mix(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


class Shingler:
    """The set of a text's word n-grams as sorted 64-bit hashes.

    A word's hash is the sum of its bytes' numbers, each times the number of
    its place in the word, so that all words of a text are hashed together.
    The few very long words are hashed one by one."""

    BLOCK = 1 << 14  # words hashed at a time
    LONG = 256  # bytes

    def __init__(self, words: int):
        self.words = words
        self.bytes, self.places, self.steps = _numbers(256, 1), _numbers(self.LONG, 2), _numbers(words, 3)
        self.blank = np.zeros(256, bool)
        self.blank[[9, 10, 11, 12, 13, 32]] = True

    def word_hashes(self, text: bytes) -> np.ndarray:
        found = np.frombuffer(b" %b " % text.lower(), np.uint8)
        edges = np.flatnonzero(_changes(self.blank[found]))[1:]
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        long = np.flatnonzero(lengths > self.LONG)
        hashes = np.empty(len(starts), np.uint64)
        for at in range(0, len(starts), self.BLOCK):
            size = np.minimum(lengths[at : at + self.BLOCK], self.LONG)
            first = np.cumsum(size) - size
            place = np.arange(int(size.sum())) - np.repeat(first, size)
            letters = found[place + np.repeat(starts[at : at + self.BLOCK], size)]
            hashes[at : at + self.BLOCK] = np.add.reduceat(self.bytes[letters] * self.places[place], first)
        for word in long:
            hashes[word] = xxhash.xxh3_64_intdigest(found[starts[word] : starts[word] + lengths[word]])
        return _mix(hashes)

    def __call__(self, text: bytes | None) -> np.ndarray:
        hashes = self.word_hashes(text or b"")
        if not len(hashes):
            return hashes
        size = min(self.words, len(hashes))
        joined = np.full(len(hashes) - size + 1, size, np.uint64)
        for n in range(size):
            joined += hashes[n : n + len(joined)] * self.steps[n]
        return _distinct(_mix(joined))


def zone_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys under which a set meets others: single hashes of small sets, zones of larger ones.

    Sets little larger than ``SMALL_SET`` show both, as they can be similar to either kind."""
    size, keys = len(shingles), []
    if percent * size <= 100 * SMALL_SET:
        # Similar sets share at least percent of each one's hashes, so the smallest shared one is among these.
        keys.append(_mix(shingles[: size - ceil(percent * size / 100) + 1]))
    if size <= SMALL_SET:
        return keys[0].view(np.int64)
    own = floor(log(size, SIZE_STEP) + 1e-9)
    sums, names = [], []
    for step in (own, own + 1):
        if step > own and 100 * size < percent * ceil(SIZE_STEP**step):
            break  # no set of the next size class is similar
        differ = floor((100 - percent) / (100 + percent) * 2 * SIZE_STEP ** (step + 1))
        zones = ceil(1.25 * differ) + 1
        zone = (shingles >> np.uint64(32)) * np.uint64(zones) >> np.uint64(32)
        zone = zone[: np.searchsorted(zone, np.uint64(ZONES_SHOWN))]
        if len(zone):
            starts = np.flatnonzero(_changes(zone))
            sums.append(np.add.reduceat(shingles[: len(zone)], starts))
            names.append(zone[starts] * np.uint64(1000) + np.uint64(step))
    if sums:
        keys.append(_mix(_mix(np.concatenate(sums)) + np.concatenate(names)))
    return np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    if 100 * min(len(one), len(other)) < percent * max(len(one), len(other)):
        return False
    common = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * common >= percent * (len(one) + len(other) - common)


class Company:
    """Those sets of a group that can be similar to others, with the n-grams they share.

    A set is at most as similar to another as the share of its n-grams that
    occur in any other set.  Sets below the threshold are left out, which makes
    further n-grams rare, and so on."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        members, grams = np.arange(len(sets)), np.concatenate(sets)
        while True:
            owner = np.repeat(np.arange(len(members), dtype=np.int32), sizes[members])
            in_order = np.sort(grams)
            repeated = _distinct(in_order[1:][in_order[1:] == in_order[:-1]])
            del in_order
            number = np.searchsorted(repeated, grams)
            number[number == len(repeated)] = 0
            shared = repeated[number] == grams if len(repeated) else np.zeros(len(grams), bool)
            counts = np.bincount(owner[shared], minlength=len(members))
            stay = 100 * counts >= percent * sizes[members]
            if stay.sum() > 0.9 * len(members) or not stay.any():
                break
            members, grams = members[stay], grams[stay[owner]]
        # In order of the n-grams they share, which bound what two sets have in common.
        order = np.argsort(counts, kind="stable")
        order = order[stay[order]]
        starts = np.searchsorted(owner, order)
        self.members, self.sizes = members[order], sizes[members[order]]
        self.grams = [number[at : at + size][shared[at : at + size]] for at, size in zip(starts, self.sizes, strict=True)]
        self.different = len(repeated)


class Node:
    """A signature tree over the sets ``start`` to ``end`` of a company."""

    def __init__(self, company: Company, start: int, end: int):
        self.least_size, self.most_size = int(company.sizes[start:end].min()), int(company.sizes[start:end].max())
        self.most = len(company.grams[end - 1])
        half = (start + end) // 2
        self.children = [] if end - start <= LEAF_SETS else [Node(company, start, half), Node(company, half, end)]
        self.start, self.end = start, end
        if self.children:
            self.bits = self.children[0].bits | self.children[1].bits
            self.hidden = max(child.hidden for child in self.children)
        else:
            maps = [signature(grams) for grams in company.grams[start:end]]
            self.bits = np.any([bits for bits, _ in maps], axis=0)
            self.hidden = max(hidden for _, hidden in maps)
            self.grams = np.concatenate(company.grams[start:end])
            self.firsts = np.cumsum([0, *map(len, company.grams[start : end - 1])])


def signature(grams: np.ndarray) -> tuple[np.ndarray, int]:
    """A set's bitmap, and how many of its n-grams share a bit with another one."""
    bits = np.zeros(BITMAP_BITS, bool)
    bits[grams % BITMAP_BITS] = True
    return bits, len(grams) - int(np.count_nonzero(bits))


def link_group(sets: list[np.ndarray], visitors: int, percent: int, hosted: bool) -> tuple[list[tuple[int, int]], list[int]]:
    """Links that connect all similar sets of a group, and the sets unlike the host.

    The first ``visitors`` sets are held against all, the others only by way
    of them.  With ``hosted`` the first set is the host; those unlike it then
    become visitors too."""
    links: list[tuple[int, int]] = []
    root = list(range(len(sets)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def link(i: int, j: int) -> None:
        if (a := top(i)) != (b := top(j)):
            links.append((i, j))
            root[a] = b

    unlike = list(range(visitors))
    if hosted:
        unlike = [i for i in range(1, len(sets)) if not similar(sets[0], sets[i], percent)]
        for i in set(range(1, len(sets))).difference(unlike):
            link(0, i)
    if not unlike or (hosted and len(sets) == 2):
        return links, unlike
    company = Company(sets, percent)
    if len(company.members) < 2:
        return links, unlike
    tree = Node(company, 0, len(company.members))
    visiting, own = set(unlike), np.zeros(company.different, bool)
    for i, size, grams in zip(company.members.tolist(), company.sizes.tolist(), company.grams, strict=True):
        # Sets outside the host's component visit all others, so those inside need not.
        if i not in visiting or (hosted and top(i) == top(0)):
            continue
        bits, hidden = signature(grams)
        own[grams] = True
        nodes = [tree]
        while nodes:
            node = nodes.pop()
            # The sizes nearest to this one's are the most similar that the node can hold.
            near = min(max(size, node.least_size), node.most_size)
            if 100 * min(size, near) < percent * max(size, near):
                continue
            overlap = min(len(grams), node.most)
            if (100 + percent) * overlap >= percent * (size + node.least_size):
                overlap = min(overlap, int(np.count_nonzero(bits & node.bits)) + min(hidden, node.hidden))
            if (100 + percent) * overlap < percent * (size + node.least_size):
                continue
            if node.children:
                nodes += node.children
                continue
            common = np.add.reduceat(own[node.grams], node.firsts, dtype=np.int64)
            alike = (100 + percent) * common >= percent * (size + company.sizes[node.start : node.end])
            for j in company.members[node.start : node.end][alike].tolist():
                link(i, j)
        own[grams] = False
    return links, unlike


def linked_documents(df: DataFrame, id_col: str, text_col: str, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by chains of links between similar texts.

    Texts are lower-cased (A-Z) and parted by ASCII white space.  A text's set
    holds its distinct ``words``-grams, or all its words as one if they are
    fewer.  Two documents link when the sets' intersection is at least
    ``percent`` hundredths of their union.  Returns ``id_col``, n_shingles and
    component_id, the smallest id in the group.  Null and blank texts have no
    n-grams and link with nothing; repeated rows link like other copies; null
    ids never name a group that has another id."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    id_type = df.schema[id_col].dataType.simpleString()
    docs = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def show(stream: Iterator[tuple]) -> Iterator[tuple]:
        shingler = Shingler(words)
        for key, row_key, text in stream:
            shingles = shingler(text)
            own = xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63
            yield key, row_key, own, len(shingles), zone_keys(shingles, percent).tolist() if len(shingles) else []

    folder = run_location(spark, "shingle-zones")
    docs = docs.withColumn("row_key", F.xxhash64("id", "text"))
    map_stream(docs.select("id", "row_key", "text"), f"id {id_type}, row_key long, set_key long, size long, zones array<long>",
               show, 512).write.parquet(folder)
    shown = spark.read.parquet(folder)
    owners = shown.where(F.col("size") > 0).groupBy("set_key").agg(F.min("row_key").alias("row_key"))
    zones = shown.select("set_key", F.explode("zones").alias("zone")).distinct()
    hosts = zones.groupBy("zone").agg(F.min("set_key").alias("host"), F.max("set_key").alias("last")).where(
        F.col("host") < F.col("last")).drop("last")
    guests = zones.join(hosts, "zone").where(F.col("set_key") != F.col("host")).select("host", "set_key").distinct().checkpoint()

    # The texts of all sets that have company, then the parts of each host's group.
    company = guests.select("set_key").union(guests.select("host")).distinct().join(owners, "set_key")
    texts = docs.select("row_key", "text").join(company, "row_key").dropDuplicates(["set_key"]).select(
        "set_key", "text").checkpoint()
    sizes = texts.select("set_key", F.octet_length("text").alias("bytes"))

    def split(sets: DataFrame, count: str, number: str) -> DataFrame:
        """The sets of each host dealt out so that some PART_BYTES of text share a number."""
        counts = sets.join(sizes, "set_key").groupBy("host").agg(F.ceil(F.sum("bytes") / PART_BYTES).cast("int").alias(count))
        return sets.join(counts, "host").withColumn(number, F.pmod(F.xxhash64("set_key", F.lit(number)), F.col(count)).cast("int"))

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    placed = split(guests, "parts", "part").withColumn("block", F.lit(0))
    hosting = placed.select("host", "parts").distinct().select(
        "host", F.col("host").alias("set_key"), "parts", each("parts").alias("part"), F.lit(0).alias("block"))
    members = placed.withColumn("rank", F.lit(1)).unionByName(hosting.withColumn("rank", F.lit(0)))

    def compare(hosted: bool):
        def run(stream: Iterator[tuple]) -> Iterator[tuple]:
            shingler = Shingler(words)
            for (host, parts, _, _), rows in groupby(stream, key=lambda row: row[:4]):
                keys, sets, first, visiting = [], [], 0, set()
                for *_, rank, key, text in rows:
                    if rank == 0:
                        visiting.add(key)
                    elif key in visiting:
                        continue  # a visitor from this part is there already
                    keys.append(key)
                    sets.append(shingler(text))
                    first += rank == 0
                links, unlike = link_group(sets, first, percent, hosted)
                yield from ((keys[i], keys[j], None, None) for i, j in links)
                if hosted and parts > 1:
                    yield from ((keys[i], None, host, parts) for i in unlike)
        return run

    def compared(members: DataFrame, hosted: bool) -> DataFrame:
        group = ["host", "parts", "part", "block"]
        rows = members.join(texts, "set_key").select(*group, "rank", "set_key", "text")
        return map_stream(rows.repartition(*group).sortWithinPartitions(*group, "rank", "set_key"),
                          "a long, b long, host long, parts int", compare(hosted)).checkpoint()

    first = compared(members, True)
    links = first.where(F.col("host").isNull())
    unlike = first.where(F.col("host").isNotNull()).select("host", F.col("a").alias("set_key"), "parts")
    if not unlike.isEmpty():
        visitors = split(unlike, "blocks", "block").checkpoint()
        visits = visitors.select("host", "set_key", "parts", each("parts").alias("part"), "block", F.lit(0).alias("rank"))
        visited = placed.drop("block").join(visitors.select("host", "blocks").distinct(), "host").select(
            "host", "set_key", "parts", "part", each("blocks").alias("block"), F.lit(1).alias("rank"))
        links = links.unionByName(compared(visits.unionByName(visited), False))

    roots = components(links.select("a", "b")).withColumnRenamed("node", "set_key")
    grouped = (shown.select("id", "set_key", "size").join(roots, "set_key", "left")
               .withColumn("root", F.coalesce("root", "set_key")))
    names = grouped.groupBy("root").agg(F.min("id").alias("name"))
    return grouped.join(names, "root").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("name")).otherwise(F.col("id")).alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word n-grams."""
    return linked_documents(read_table(spark, folder, "documents"), "doc_id", "text", words=4, percent=85)
