"""Grid nearest neighbour and substring containment against brute force."""

import math
import random

from strata.operators.matching import close_pairs, containment_matches, nearest_candidate, on_sphere


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * 6371.0 * math.atan2(math.sqrt(min(a, 1.0)), math.sqrt(max(1 - min(a, 1.0), 0.0)))


def _points(rng, n, prefix):
    pts = []
    for i in range(n):
        kind = i % 5
        if kind == 0:      # clustered, as in a city
            lat, lon = 53.4 + rng.uniform(-0.05, 0.05), -2.2 + rng.uniform(-0.05, 0.05)
        elif kind == 1:    # near the date line
            lat, lon = rng.uniform(-60, 60), rng.choice([179.99, -179.99]) + rng.uniform(-0.01, 0.01)
        elif kind == 2:    # near a pole
            lat, lon = rng.choice([89.9, -89.9]) + rng.uniform(-0.09, 0.09), rng.uniform(-180, 180)
        else:
            lat, lon = rng.uniform(-90, 90), rng.uniform(-180, 180)
        pts.append((f"{prefix}{i:04d}", lat, lon))
    return pts


def test_nearest_matches_brute_force(spark):
    rng = random.Random(7)
    queries = _points(rng, 120, "q")
    cands = _points(rng, 150, "c")
    cands += [("c9998", cands[0][1], cands[0][2]), ("c9999", cands[3][1], cands[3][2])]  # exact ties
    queries += [("q_null", None, 1.0), ("q_same", cands[0][1], cands[0][2])]
    qdf = spark.createDataFrame(queries, "k string, lat double, lon double")
    cdf = spark.createDataFrame(cands + [("c_null", None, None)], "ck string, clat double, clon double")
    got = {r["k"]: (r["nearest_key"], r["distance_km"])
           for r in nearest_candidate(qdf, "k", "lat", "lon", cdf, "ck", "clat", "clon").collect()}
    assert "q_null" not in got
    for k, lat, lon in queries:
        if lat is None:
            continue
        best = min((_haversine(lat, lon, clat, clon), ck) for ck, clat, clon in cands)
        key, dist = got[k]
        assert abs(dist - best[0]) < 1e-6, (k, got[k], best)
        if key != best[1]:
            # only acceptable when the two candidates are equally distant
            other = next(c for c in cands if c[0] == key)
            assert abs(_haversine(lat, lon, other[1], other[2]) - best[0]) < 1e-9
    assert got["q_same"] == ("c0000", 0.0)


def test_nearest_with_one_far_candidate(spark):
    qdf = spark.createDataFrame([("a", 51.5, -0.1), ("b", -33.9, 151.2)], "k string, lat double, lon double")
    cdf = spark.createDataFrame([("x", 0.0, 0.0)], "ck string, clat double, clon double")
    got = {r["k"]: r["nearest_key"] for r in nearest_candidate(qdf, "k", "lat", "lon", cdf, "ck", "clat",
                                                              "clon").collect()}
    assert got == {"a": "x", "b": "x"}


def test_far_queries_meet_few_candidates(spark):
    rng = random.Random(3)
    towns = [(f"c{i:04d}", rng.uniform(50, 58), rng.uniform(-6, 1)) for i in range(2000)]
    far = [(f"q{i:04d}", rng.uniform(-50, 40), rng.uniform(-180, 180)) for i in range(200)]
    pairs = close_pairs(on_sphere(spark.createDataFrame(far, "k string, lat double, lon double"), "k", "lat", "lon", "_q"),
                        on_sphere(spark.createDataFrame(towns, "k string, lat double, lon double"), "k", "lat", "lon", "_c"))
    assert 200 <= pairs.count() < 200 * 2000 / 100


def test_containment_matches_brute_force(spark):
    # Made-up owner and company names for the test.
    names = ["ACME AVIATION", "ACME AVIATION LTD", "BLUE SKY", "BLUE SKY JETS LIMITED", "JET", "NORTHERN AIR",
             "AIR", "THE NORTHERN AIR CO", "X", "ÉCLAIR AIR", "ÉCLAIR AIR LTD", "SKY"]
    index = ["ACME AVIATION LTD", "BLUE SKY JETS", "NORTHERN AIR CO", "AIR", "ÉCLAIR AIR LTD", "SKY LTD", "JETS"]
    got = {(r["n"], r["i"]): round(r["score"], 9) for r in containment_matches(
        spark.createDataFrame([(n,) for n in names], "n string"), "n",
        spark.createDataFrame([(i,) for i in index], "i string"), "i", 0.6).collect()}
    want = {}
    for n in names:
        for i in index:
            short, long_ = sorted([n, i], key=len)
            if short in long_ and len(short) / len(long_) > 0.6:
                want[(n, i)] = round(len(short) / len(long_), 9)
    assert got == want
