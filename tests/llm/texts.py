"""Made-up documents for the tests: invented words, odd rows, copies and ties."""

import random

LONG_ID = 10**12


def words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "Te", "ür", "x", "9"], k=rng.randint(1, 4)))
                    for _ in range(count))


def odd_texts(seed: int = 5, count: int = 30) -> list[tuple[int | None, str | None]]:
    """(id, text) rows: null, empty, blank, very long and repeated ones among plain texts."""
    rng = random.Random(seed)
    plain = [words(rng, rng.randint(1, 80)) for _ in range(count)]
    texts = [None, "", " \n\t ", "one", "x" * 30_000, words(rng, 20_000), "a\r\n b c\x85d  \n", *plain, plain[0], plain[0]]
    rows = [(i * 3, text) for i, text in enumerate(texts)]
    return [*rows, rows[-1], (None, "no id"), (LONG_ID, plain[1])]


def documents(spark, rows=None):
    """Rows as a table whose further columns bear names that operators also use."""
    rows = odd_texts() if rows is None else rows
    return spark.createDataFrame([(i, t, "extra", 1) for i, t in rows], "doc_id long, text string, shard string, line int")


def result(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)
