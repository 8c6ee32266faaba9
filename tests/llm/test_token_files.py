import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm.token_files import (
    TOKENIZER_FILE, compress, document_token_files, expand, read_documents, text_encoder, tokens_at, write_token_files,
)
from tests.llm.texts import documents, odd_texts


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_library(library, tokenizer_file, spark, sf001):
    encode = text_encoder(tokenizer_file)
    texts = ["", " ", "a  b", " a", "a ", "a\n b", "a \nb", "x\n  y", "x\x1c y\x85 z", "\xa0 b\xa0 c", "it's I'll 3a! ?? \t a",
             "՘ a౜ 漢字 hi", "<|endoftext|> a", "é é x", "'s 's", " " * 5000, "\n" * 5000, "y" * 50_000]
    texts += [row.text or "" for row in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == library(text), text[:50]


def test_compressed_ids_expand_again():
    rng = np.random.default_rng(3)
    phrases = [rng.integers(0, 900, size=rng.integers(2, 9)) for _ in range(50)]
    some = np.concatenate([phrases[n] for n in rng.integers(0, 50, size=4000)]).astype("<u4")
    for ids in (some, some[:1], some[:0], np.zeros(1001, "<u4"), rng.integers(0, 50_000, size=3000).astype("<u4")):
        grammar = compress(ids)
        assert expand(*grammar).tolist() == ids.tolist()
        for first in range(0, len(ids), 97):
            assert expand(*grammar, first, min(first + 40, len(ids))).tolist() == ids[first : first + 40].tolist()
    base, rules, lengths, symbols = compress(some)
    assert len(symbols) < len(some) / 2 and lengths.max() > 4 and (rules < base + len(rules)).all()


def test_files_hold_all_documents_in_order(spark, scratch, library, tokenizer_file):
    rows = odd_texts()
    write_token_files(documents(spark, rows), "doc_id", "text", f"{scratch}/ids", tokenizer_file, block_chars=500)
    found = sorted(read_documents(spark, f"{scratch}/ids").collect(), key=lambda row: row.start)
    assert spark.read.parquet(f"{scratch}/ids").count() > 5
    keys = [row.doc_id for row in found]
    assert keys == sorted((key for key, _ in rows), key=lambda key: (key is not None, key))
    expected = sorted(([key, [*library(text), 2]] for key, text in rows), key=repr)
    assert sorted(([row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()] for row in found), key=repr) == expected
    start = 0
    for row in found:
        assert row.start == start
        start += len(row.token_ids) // 4
    long = next(key for key, text in rows if text and len(text) > 50_000)
    ids = next(ids for key, ids in expected if key == long)
    assert tokens_at(spark, f"{scratch}/ids", long, 7000, 30) == ids[7000:7030]
    assert tokens_at(spark, f"{scratch}/ids", long) == ids and tokens_at(spark, f"{scratch}/ids", -5) == []


def test_empty_table(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/documents.parquet")
    assert document_token_files(spark, scratch).collect() == []
