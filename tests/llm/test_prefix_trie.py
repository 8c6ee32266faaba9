import hashlib
import random

import pytest

from strata.llm import prefix_trie
from strata.llm.prefix_trie import conversation_trie
from tests.llm.texts import result


def brute_force(conversations):
    """Every node from the members of every beginning; ``conversations`` maps ids to turn lists."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {node: [other for other in members if other and other[:-1] == node] for node in members}

    def leaves(node):
        return sum(map(leaves, children[node])) or 1

    def saved(node):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return own + sum(map(saved, children[node]))

    for node, convs in members.items():
        ends = ",".join(str(conv) for conv in sorted(convs) if len(conversations[conv]) == len(node))
        yield (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
               leaves(node), saved(node), hashlib.sha256(ends.encode()).hexdigest())


def made_up_conversations(seed):
    rng = random.Random(seed)
    said = [("user", "hi"), ("assistant", "hällo"), ("", ""), ("user", ""), ("", "user"), ("tool", "x" * 300)]
    conversations = {rng.randrange(10**6): [rng.choice(said) for _ in range(rng.randint(0, 6))] for _ in range(150)}
    long = [rng.choice(said) for _ in range(90)]
    conversations |= {10**7 + n: long[: n * 9] for n in range(10)}  # one conversation, stored as it grew
    return conversations | {10**8 + n: said for n in range(30)}


@pytest.mark.parametrize("block", [4, 60, 4000])
def test_equals_brute_force_for_any_block_size(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK_PATHS", block)
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", block // 2)
    conversations = made_up_conversations(block)
    turns = [(conv, n, role or None, text or None, "extra") for conv, said in conversations.items()
             for n, (role, text) in enumerate(said)]
    random.Random(1).shuffle(turns)
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, path string")
    ids = spark.createDataFrame([(conv,) for conv in conversations] * 2, "conv_id long")
    found = conversation_trie(table, "conv_id", "turn", "role", "text", ids)
    assert result(found) == sorted(brute_force(conversations), key=repr)


def test_null_turns_come_first_and_null_ids_are_left_out(spark):
    rows = [(1, None, "user", "a"), (1, 0, "user", "b"), (2, 5, "user", "a"), (None, 0, "user", "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = conversation_trie(table, "conv_id", "turn", "role", "text")
    assert result(found) == sorted(brute_force({1: [("user", "a"), ("user", "b")], 2: [("user", "a")]}), key=repr)


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie(none, "conv_id", "turn", "role", "text").collect() == []
