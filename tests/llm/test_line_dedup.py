import random
from collections import Counter

import pytest

from strata.llm import line_dedup
from strata.llm.line_dedup import drop_repeated_lines
from tests.llm.texts import documents, odd_texts

BLANKS = " \t\n\v\f\r"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))


def brute_force(rows, min_docs, min_chars=1):
    docs = Counter(k for _, t in rows for k in set(map(key, (t or "").split("\n"))))
    gone = {k for k, n in docs.items() if n >= min_docs and len(k) >= min_chars}
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [line for line in lines if key(line) not in gone]
        yield i, len(lines), len(lines) - len(kept), "\n".join(kept)


def lined_rows():
    rng = random.Random(4)
    lines = ["Menu", " menu\r", "HOME\t", "ÄB", "äb", "", "  ", "longer shared line", *(f"own {i}" for i in range(400))]
    rows = [(i, "\n".join(rng.choices(lines[:8], k=3) + rng.choices(lines, k=9))) for i in range(150)]
    return rows + odd_texts() + [(1000 + i, "copy\ncopy\nof a page") for i in range(12)]


@pytest.mark.parametrize("common_share", [10_000, 20, 1])
def test_equals_brute_force(spark, monkeypatch, common_share):
    """With all, some and none of the repeated lines being common ones."""
    monkeypatch.setattr(line_dedup, "COMMON_SHARE", common_share)
    rows = lined_rows()
    for min_docs, min_chars in ((2, 1), (10, 1), (10, 5)):
        found = drop_repeated_lines(documents(spark, rows).repartition(5), "doc_id", "text", min_docs, min_chars)
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(brute_force(rows, min_docs, min_chars), key=repr)


def test_first_document_keeps_the_first_line(spark):
    rows = [(i, "copy\nCOPY \nof a page" if i else "own\ncopy\ncopy") for i in range(12)]
    found = {r.doc_id: r.kept_text for r in
             drop_repeated_lines(documents(spark, rows), "doc_id", "text", 10, keep_first=True).collect()}
    assert found == {0: "own\ncopy", 1: "of a page"} | {i: "" for i in range(2, 12)}


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, []), "doc_id", "text").collect() == []


def test_filters_grow_with_the_lines(spark):
    rows = documents(spark, [(i, "\n" * 999) for i in range(1200)] + [(None, None)]).select("text")
    assert line_dedup.filter_bytes(rows) == 4 << 20  # 1.2 million lines of 16 bits take 2.4 MB
    assert line_dedup.filter_bytes(rows.limit(0)) == line_dedup.BLOCK_BYTES
