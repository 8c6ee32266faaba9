import os

import numpy as np
import pytest
import tiktoken

from strata.llm.byte_bpe import RANKS_FILE, SPLIT, decode, encode, encoded_and_decoded, read_ranks
from tests.llm.texts import documents, odd_texts


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def test_ids_equal_the_tokenizer_library_and_decode_to_the_text(spark, ranks, sf0001):
    rows = [(i, t) for i, t in odd_texts() if i is not None]
    rows += [(10**6 + r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    expected = {i: (library.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows}
    back = decode(encode(documents(spark, rows), "doc_id", "text", ranks), "doc_id", "token_ids", ranks).collect()
    assert len(back) == len(rows)
    for r in back:
        assert (np.frombuffer(r.token_ids, "<u4").tolist(), bytes(r.text_bytes)) == expected[r.doc_id]


def test_empty_table_and_columns(spark):
    df = encoded_and_decoded(documents(spark, []), "doc_id", "text")
    assert df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] and df.collect() == []
