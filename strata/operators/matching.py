"""Exact nearest-neighbour and name-containment matching as equi-joins.

Neither operator compares every query with every candidate.  Nearest
neighbour descends from large to small cells and keeps only those that can
hold the closest candidate.  Containment matching turns "one name contains
the other with a length ratio above a threshold" into an equi-join on
substrings of qualifying lengths.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame, Window, functions as F

from strata.functions.geo import haversine_km

# Points lie on a unit sphere inside a cube of side 2.  A cell of n bits has
# the side 2 / 2^n, so the finest ones measure some 1.6 km.
AXES = ("x", "y", "z")
FIRST_BITS = 1
CELL_BITS = (3, 5, 7, 9, 11, 13)
# The sphere touches fewer than 100,000 cells of 7 bits, however many candidates there are.
BROADCAST_BITS = 7
ROUNDING = 1e-9  # of the sphere's radius: 6 mm on Earth


SMALL_ROWS = 500_000


def small_side(dim: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """``dim`` for a join with a fact: marked for broadcasting if it has at most
    ``max_rows`` rows, so that a fact with few keys need not be shuffled by them.
    A larger one stays as it is, and Spark shuffles and splits skewed keys."""
    return F.broadcast(dim) if dim.limit(max_rows + 1).count() <= max_rows else dim


def on_sphere(df: DataFrame, key: str, lat: str, lon: str, prefix: str) -> DataFrame:
    """Rows with a place: the key, latitude, longitude and place on the unit sphere."""
    places = df.select(F.col(key).alias(prefix), F.col(lat).cast("double").alias(f"{prefix}lat"),
                       F.col(lon).cast("double").alias(f"{prefix}lon"))
    phi, lam = F.radians(f"{prefix}lat"), F.radians(f"{prefix}lon")
    return places.select("*", (F.cos(phi) * F.cos(lam)).alias("x"), (F.cos(phi) * F.sin(lam)).alias("y"),
                         F.sin(phi).alias("z")).where((F.abs("x") <= 1) & (F.abs("z") <= 1))


def _cell_number(parts) -> int | Column:
    x, y, z = parts
    return x * (1 << 40) + y * (1 << 20) + z


def _cell(bits: int) -> Column:
    return _cell_number([F.floor((F.col(axis) + 1) * float(1 << (bits - 1))) for axis in AXES])


def _distance(along: list[Column]) -> Column:
    return F.sqrt(reduce(add, [d * d for d in along]))


def close_pairs(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pairs of a query and a candidate among which each query's closest one is.

    Level by level, a query meets the occupied cells inside those it kept.  The
    candidates of a cell fill a box; a cell stays when the near side of its box
    is no farther than the far side of some other cell's."""
    every_cell = [_cell_number(parts) for parts in product(range((1 << FIRST_BITS) + 1), repeat=len(AXES))]
    kept = queries.select("*", F.explode(F.array(*[F.lit(n).cast("long") for n in every_cell])).alias("cell"))
    for outer, bits in zip((FIRST_BITS, *CELL_BITS), CELL_BITS):
        boxes = candidates.groupBy(_cell(outer).alias("cell"), _cell(bits).alias("inner")).agg(
            *[F.min(axis).alias(f"{axis}_low") for axis in AXES], *[F.max(axis).alias(f"{axis}_high") for axis in AXES])
        met = kept.join(F.broadcast(boxes) if bits <= BROADCAST_BITS else boxes, "cell")
        sides = [(F.col(axis) - F.col(f"{axis}_low"), F.col(f"{axis}_high") - F.col(axis)) for axis in AXES]
        near = _distance([F.greatest(-low, -high, F.lit(0.0)) for low, high in sides])
        far = _distance([F.greatest(low, high) for low, high in sides])
        bounds = met.select(*queries.columns, F.col("inner").alias("cell"), near.alias("near"),
                            F.min(far).over(Window.partitionBy("_q")).alias("reach"))
        kept = bounds.where(F.col("near") <= F.col("reach") + ROUNDING).drop("near", "reach")
    return kept.drop(*AXES).join(candidates.select("*", _cell(CELL_BITS[-1]).alias("cell")).drop(*AXES), "cell")


def nearest_candidate(queries: DataFrame, query_key: str, q_lat: str, q_lon: str,
                      candidates: DataFrame, cand_key: str, c_lat: str, c_lon: str) -> DataFrame:
    """For each query (unique ``query_key``) with both coordinates, the
    candidate at the smallest haversine distance (ties: lowest ``cand_key``):
    columns (query_key, nearest_key, distance_km unrounded).  Queries without
    any usable candidate are absent."""
    from strata.sources.sinks import ensure_checkpoint_dir

    ensure_checkpoint_dir(queries.sparkSession)
    # Every level reads the candidates: checkpoint them rather than recompute what builds them.
    places = on_sphere(candidates, cand_key, c_lat, c_lon, "_c").where(F.col("_c").isNotNull()).checkpoint()
    pairs = close_pairs(on_sphere(queries, query_key, q_lat, q_lon, "_q"), places)
    closest = F.min(F.struct(haversine_km("_qlat", "_qlon", "_clat", "_clon").alias("d"), F.col("_c").alias("k")))
    return pairs.groupBy("_q").agg(closest.alias("m")).select(
        F.col("_q").alias(query_key), F.col("m.k").alias("nearest_key"), F.col("m.d").alias("distance_km"))


def containment_matches(names: DataFrame, name_key: str, index: DataFrame, index_name: str,
                        threshold: float = 0.6) -> DataFrame:
    """All (name, index name) pairs where one contains the other and the
    shorter is more than ``threshold`` of the longer's length, with
    score = shorter / longer.  Both inputs hold upper-cased, trimmed text.

    A qualifying shorter string is a substring of the longer of length
    m > threshold * L, so each longer string is cut into just its substrings
    of such lengths (about (1 - threshold)^2 L^2 / 2 of them), further kept to
    the lengths that occur on the other side, and equi-joined with the other
    side's whole strings.  Exact, and no all-pairs comparison."""
    def lengths(df: DataFrame, col: str) -> list[int]:
        # Distinct string lengths: at most the longest name's length, however
        # many rows there are, so collecting them is bounded.
        return sorted(r[0] for r in df.select(F.length(col)).distinct().collect() if r[0])

    def pieces(df: DataFrame, col: str, alias: str, other_lengths: list[int]) -> DataFrame:
        # Only substrings as long as some name on the other side can match it,
        # so only those lengths are cut.
        text = F.col(col)
        n = F.length(text)
        lo = F.floor(F.lit(threshold) * n).cast("int") + 1
        allowed = F.array(*[F.lit(v) for v in other_lengths]) if other_lengths else F.array().cast("array<int>")
        sizes = F.filter(F.sequence(lo, n), lambda m: F.array_contains(allowed, m))
        spans = F.flatten(F.transform(
            sizes, lambda m: F.transform(F.sequence(F.lit(1), n - m + 1),
                                         lambda p: F.struct(p.alias("p"), m.alias("m")))))
        exploded = df.where(n > 0).select(text.alias("_text"), F.explode(spans).alias("span"))
        return exploded.select(F.col("_text").alias(alias),
                               F.substring(F.col("_text"), F.col("span.p"), F.col("span.m")).alias("piece"),
                               F.length(F.col("_text")).alias("_longer_len")).distinct()

    from strata.sources.sinks import ensure_checkpoint_dir

    # Each side's distinct names feed three plans (lengths, pieces, join):
    # checkpoint them once rather than recompute what builds them.
    ensure_checkpoint_dir(names.sparkSession)
    a = names.select(F.col(name_key).alias("_name")).distinct().checkpoint(eager=True)
    b = index.select(F.col(index_name).alias("_index")).distinct().checkpoint(eager=True)
    a_lengths, b_lengths = lengths(a, "_name"), lengths(b, "_index")
    # index name inside the name: pieces of names against whole index names
    name_pieces = pieces(a, "_name", "_name", b_lengths)
    left = name_pieces.join(b, name_pieces.piece == b._index).select(
        "_name", "_index", (F.length("_index") / F.col("_longer_len")).alias("score"))
    # name inside the index name: pieces of index names against whole names
    index_pieces = pieces(b, "_index", "_index", a_lengths)
    right = index_pieces.join(a, index_pieces.piece == a._name).select(
        "_name", "_index", (F.length("_name") / F.col("_longer_len")).alias("score"))
    both = left.unionByName(right)
    return (both.where(F.col("score") > threshold).groupBy("_name", "_index").agg(F.max("score").alias("score"))
                .withColumnRenamed("_name", name_key).withColumnRenamed("_index", index_name))
