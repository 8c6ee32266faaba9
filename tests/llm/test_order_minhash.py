from pyspark.sql import functions as F

from strata.llm.order_minhash import as_text, fingerprint, likeness
from tests.llm.texts import documents, odd_texts


def likenesses(spark, pairs):
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    near = df.select("i", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near"))
    return [r.near for r in near.orderBy("i").collect()]


def test_equal_texts_and_only_those_are_equal(spark):
    prints = {}
    for r in documents(spark).select("text", as_text(fingerprint(F.col("text"))).alias("print")).collect():
        assert r["print"] and len(r["print"]) % 8 == 0
        assert prints.setdefault(r.text or "", r["print"]) == r["print"]
    assert len(set(prints.values())) == len({t or "" for _, t in odd_texts()})


def test_likeness_follows_edits_order_and_repeats(spark):
    words = [f"w{i * 7919 % 1000}" for i in range(1000)]
    text = " ".join(words)
    few, many = (" ".join("new" if i % step == 0 else w for i, w in enumerate(words)) for step in (100, 10))
    moved = " ".join(words[500:] + words[:500])
    same, small, large, swapped, other, repeats, empty = likenesses(spark, [
        (text, text), (text, few), (text, many), (text, moved), (text, " ".join(f"x{i}" for i in range(1000))),
        ("again and " * 50, "again and " * 100), ("", None)])
    assert same == empty == 1 and other == 0
    assert 1 > small > large > 0
    assert 0.2 < swapped < 0.8  # the same k-mers, half of the pairs in another order
    assert repeats < 0.8  # the same set of k-mers
