import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings, strategies as st

from strata.llm.sharding import permute, row_at, shuffled_shards
from tests.llm.texts import documents, odd_texts


@settings(deadline=None, max_examples=60)
@given(st.integers(1, 3000), st.integers(0, 2**40))
def test_permutation_is_reversible_and_whole(size, seed):
    numbers = np.arange(size)
    there = permute(numbers, size, seed)
    assert sorted(there) == list(numbers)
    assert (permute(there, size, seed, inverse=True) == numbers).all()


def test_shards_are_even_gapless_and_computable(spark):
    rows = shuffled_shards(documents(spark), "doc_id", "text", 7, seed=3).collect()
    expected = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in odd_texts())
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == expected
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert row_at(r.shard, r.slot, 7, len(rows), 3) == r.row_number
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    ids = [r.doc_id for r in sorted(rows, key=lambda r: r.row_number)]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)


def test_same_seed_same_shards_and_empty_table(spark):
    first, second = (sorted(map(tuple, shuffled_shards(documents(spark).repartition(n), "doc_id", "text", 5).collect()),
                            key=repr) for n in (1, 6))
    assert first == second
    assert shuffled_shards(documents(spark, []), "doc_id", "text", 5).collect() == []
