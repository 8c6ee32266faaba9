import os
import random

from strata.llm.byte_bpe import RANKS_FILE, read_ranks
from strata.llm.word_pieces import PieceCounter, piece_counts
from tests.llm.texts import documents, odd_texts


def greedy(word: bytes, pieces: set[bytes]) -> int:
    """Longest match from each point, by trying every length."""
    rest, count = b" " + word, 0
    while rest:
        size = next((n for n in range(len(rest), 0, -1) if rest[:n] in pieces), 0)
        if not size:
            return 1
        rest, count = rest[size:], count + 1
    return count


def test_automaton_equals_trying_every_length():
    rng = random.Random(2)
    for _ in range(200):
        pieces = {bytes(rng.choices(b"abc", k=rng.randint(1, 5))) for _ in range(rng.randint(1, 12))}
        pieces |= {b" " + piece for piece in list(pieces)[::2]}
        counter = PieceCounter(pieces)
        for _ in range(50):
            word = bytes(rng.choices(b"abcd" if rng.random() < 0.1 else b"abc", k=rng.randint(1, 12)))
            assert counter.count(word) == greedy(word, pieces), (word, pieces)


def test_counts_of_whole_texts(spark):
    pieces = set(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))
    rows = [(i, t if t is None or len(t) < 5000 else t[:5000]) for i, t in odd_texts()]
    found = sorted(map(tuple, piece_counts(documents(spark, rows), "doc_id", "text", list(pieces)).collect()), key=repr)
    split = [(i, (t or "").encode().split()) for i, t in rows]
    assert found == sorted(((i, len(w), sum(greedy(x, pieces) for x in w)) for i, w in split), key=repr)
    assert piece_counts(documents(spark, []), "doc_id", "text", list(pieces)).collect() == []
