import os
import random

import numpy as np
import tiktoken

import corpus_pipeline
from strata.llm.byte_bpe import RANKS_FILE, SPLIT, read_ranks
from tests.llm.texts import documents, words


def test_the_last_stage_returns_token_ids(spark, scratch):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = {1: "The cat sat on the mat.", 2: "Größe 12", 3: ""}
    found = corpus_pipeline.STAGES[-1][1](spark, documents(spark, list(texts.items())), scratch).collect()
    assert {r.doc_id: library.decode(np.frombuffer(r.token_ids, "<u4").tolist()) for r in found} == texts


def test_short_benchmark_items_drop_only_their_own_copies(spark, scratch):
    items = [(1, "the"), (2, "What is the capital of France?"), (3, "one two three four five six seven eight nine ten eleven")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = [(1, "the cat and the dog sat on the mat"), (2, "Q: what is the capital of France"), (3, ""),
             (4, "He asked what is the capital of France and nobody in the room knew the answer"),
             (5, f"{'a b c d ' * 20} two three four five six seven eight nine ten eleven"), (6, "nothing at all")]
    kept = corpus_pipeline.without_benchmarks(spark, documents(spark, texts), scratch)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 6]


def test_every_stage_takes_odd_rows(spark, scratch):
    """Repeated rows, ids shared by different texts, null ids and texts, a map column and an empty table."""
    spark.createDataFrame([(1, "w " * 12)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rng = random.Random(2)
    one, two, three = (words(rng, 60) for _ in range(3))
    rows = [(1, one), (1, one), (3, f"{one} end"), (3, two), (None, three), (5, three), (6, None), (7, ""), (7, "")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, more map<string, string>, _c int"
    table = spark.createDataFrame([(i, t, "xx", "s", len(t or ""), {"a": "b"}, 1) for i, t in rows], schema)
    table.coalesce(1).write.parquet(f"{scratch}/rows")
    table = spark.read.parquet(f"{scratch}/rows")
    texts = sorted(t for _, t in rows if t)
    expected = {"language": texts, "repeated lines": texts, "near copies": sorted([one, two, three, "", "", ""]),
                "benchmarks": sorted(t or "" for _, t in rows)}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, table, scratch)
        assert kept.schema.simpleString() == table.schema.simpleString()
        assert sorted(row.text or "" for row in kept.collect()) == expected[name], name
        assert all(row.more == {"a": "b"} for row in kept.collect())
        assert stage(spark, table.limit(0), scratch).collect() == []


def test_all_stages_in_sequence(spark, scratch):
    rng = random.Random(3)
    item, shared = words(rng, 15), words(rng, 9)
    own = {n: words(rng, 80) for n in range(30)}
    rows = [(n, f"{text}\n{shared}" if n < 12 else text) for n, text in own.items()]
    rows += [(100, own[20]), (101, f"{own[21]} {item} {words(rng, 40)}"), (102, None)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(i, t, "xx", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, "
                          "n_chars long").coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = [library.decode(np.frombuffer(row.token_ids, "<u4").tolist()) for row in corpus_pipeline.run(spark, scratch).collect()]
    assert sorted(text.split("\n")[0] for text in found) == sorted(own.values())
    assert sum(shared in text for text in found) == 1
