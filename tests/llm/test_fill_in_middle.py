import hashlib

import pytest
from pyspark.sql import functions as F

from strata.llm.fill_in_middle import chunks, fill_in_middle, restored
from tests.llm.texts import documents, odd_texts, result


def plainly(key, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[at : at + 8], 16) for at in (0, 8, 16, 24))
    if not text or any(marker in text for marker in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return key, len(text), "plain", None, None, text
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if h4 % 100 < 20:
        return key, len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return key, len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.fixture(scope="module")
def rows():
    passages = [text for _, text in odd_texts(count=60) if text]
    marked = [f"{passage[:cut]}{marker}{passage[cut:]}" for cut, (passage, marker) in
              enumerate(zip(passages, ["<P>", "<S>", "<M>", "<P", "<<S", ">M>"] * 20))]
    letters = ["aé漢😀" * 500, "😀", "<", "<P", "P>", "\0" * 700, "a" * 100_000]
    return [*odd_texts(), *((20_000 + n, text) for n, text in enumerate(marked + letters + passages))]


def test_equals_cuts_by_character(spark, rows):
    found = fill_in_middle(documents(spark, rows), "doc_id", "text")
    assert result(found) == sorted((plainly(*row) for row in rows), key=repr)
    assert {row.form for row in found.collect()} == {"plain", "psm", "spm"}


def test_texts_are_restored(spark, rows):
    found = fill_in_middle(documents(spark, rows), "doc_id", "text", seed=5, plain_percent=0, suffix_first_percent=50)
    back = found.select("doc_id", restored(F.col("output"), F.col("form")))
    assert result(back) == sorted(((key, text or "") for key, text in rows), key=repr)


def test_equal_passages_give_equal_chunks():
    passage = " ".join(f"wörd{n * n}" for n in range(2000))
    own, other = (chunks(f"{start}{passage}".encode()) for start in ("", "another start: "))
    assert b"".join(other).decode() == f"another start: {passage}"
    assert len(set(own) & set(other)) >= len(own) - 2 > 20


def test_empty_table(spark):
    assert fill_in_middle(documents(spark, []), "doc_id", "text").collect() == []
