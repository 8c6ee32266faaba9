import random
import re

from pyspark.sql import functions as F

from strata.llm.phrase_index import (
    anchored, benchmark_contamination, build_index, contamination, matches, phrases_of, words_of,
)
from tests.llm.texts import documents, odd_texts, result, words


def split(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(rows, items, length):
    windows = {}
    for item, text in items:
        w = split(text)
        for i in range(max(len(w) - length + 1, 1) if w else 0):
            windows.setdefault(tuple(w[i : i + length]), set()).add("" if item is None else str(item))
    sizes = {len(window) for window in windows}
    for i, text in rows:
        w, hit, found = split(text), set(), set()
        for size in sizes:
            for at in range(len(w) - size + 1):
                if names := windows.get(tuple(w[at : at + size])):
                    hit.update(range(at, at + size))
                    found |= names
        yield i, len(w), len(hit), sorted(found), bool(hit)


def test_equals_brute_force(spark):
    rng = random.Random(8)
    items = [(i, words(rng, rng.randint(11, 40))) for i in range(12)]
    items += [(20, "Only Few WÖRDS"), (21, None), (22, "..."), (None, items[0][1]), (3, items[3][1]), (23, "ka")]
    rows = odd_texts()
    for n in range(40):
        own, other = (rng.choice(items)[1] or "" for _ in range(2))
        cut = own.split()[rng.randint(0, 5) :][: rng.randint(8, 30)]
        rows.append((5000 + n, f"{words(rng, 9)}, {'-'.join(cut).upper() if n % 3 else ' '.join(cut)}. {other if n % 5 == 0 else ''}"))
    rows += [(7000, "only few wÖrds"), (7001, "only few wörds"), (7002, f"{items[1][1]} {items[1][1]}"), rows[-1]]
    for length in (10, 3):
        found = contamination(documents(spark, rows), "doc_id", "text",
                              spark.createDataFrame(items, "item_id long, text string"), "item_id", "text", length)
        assert result(found) == sorted(brute_force(rows, items, length), key=repr)


def test_words_close_to_the_rarest_match_in_any_order(spark):
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    texts = documents(spark, [(1, "six five x four three two one"), (2, "one two three a b c d e f g h six"), (3, "six")])
    texts = texts.select("doc_id", words_of(F.col("text")).alias("words"))
    anchors = anchored(phrases_of(items, "item_id", "text"), texts)
    found = matches(build_index(texts, anchors), anchors, 0.8)
    assert {(r.doc_id, r.share) for r in found.collect()} == {(1, 1.0)}


def test_passages_with_any_replaced_word_are_reported(spark, scratch):
    passage = "one two three four five six seven eight nine ten".split()
    changed = [(n, " ".join([*"abcdefg", *passage[:n], f"new{n % 2}", *passage[n + 1 :], *"hijk"])) for n in range(10)]
    rows = [*changed, (20, " ".join(passage)), (21, " ".join(passage[:7])), (22, None)]
    items = [(5, " ".join(passage)), (6, "one absent three four five six seven eight nine missing")]
    for kept, near in ((rows, {5, 6}), (changed[:1], {5})):  # in the second table, the word "one" is nowhere
        folder = f"{scratch}/{len(kept)}"
        documents(spark, kept).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        found = {r.doc_id: r for r in benchmark_contamination(spark, folder).collect()}
        assert {i for r in found.values() for i in map(int, r.near_item_ids)} == near
        assert all("5" in found[i].near_item_ids and found[i].near_share >= 0.8 for i, _ in kept if i < 21)
        assert all(found[i].near_item_ids == [] for i, _ in kept if i > 20)
        assert {i for i, r in found.items() if r.contaminated} == {i for i, _ in kept if i == 20}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    some = contamination(documents(spark), "doc_id", "text", none, "item_id", "text")
    assert {(r.n_hit, r.contaminated) for r in some.collect()} == {(0, False)} and some.count() == len(odd_texts())
    assert contamination(documents(spark, []), "doc_id", "text", none, "item_id", "text").collect() == []
