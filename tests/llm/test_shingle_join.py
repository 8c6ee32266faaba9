import random

import numpy as np

from strata.llm.components import components
from strata.llm.shingle_join import Company, Shingler, link_group, linked_documents, similar, zone_keys
from tests.llm.texts import documents, odd_texts, result, words


def sets_of(rows, size):
    for i, text in rows:
        w = (text or "").encode().lower().split()
        yield i, {tuple(w[n : n + size]) for n in range(max(len(w) - size + 1, 1))} if w else set()


def brute_force(rows, size, percent):
    sets = list(sets_of(rows, size))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    names = {g: min((i for (i, _), h in zip(sets, group) if h == g and i is not None), default=None) for g in group}
    return sorted(((i, len(s), names[g] if s else i) for (i, s), g in zip(sets, group)), key=repr)


def near_copies(rng, count):
    """Made-up texts, each with copies that differ by about as much as the threshold allows."""
    rows = []
    for base in range(count):
        text = words(rng, rng.randint(3, 400)).split()
        for copy in range(rng.randint(1, 6)):
            changed = list(text)
            for _ in range(int(len(text) * rng.random() * 0.05)):
                changed[rng.randrange(len(changed))] = f"new{rng.random()}"
            text = changed if rng.random() < 0.4 else text
            rows.append((10_000 + base * 10 + copy, " ".join(changed)))
    return rows


def test_equals_brute_force(spark):
    rows = odd_texts() + near_copies(random.Random(3), 60) + [(1, "two words"), (2, "TWO\twords "), (3, "words two")]
    for size, percent in ((4, 85), (5, 80)):
        assert result(linked_documents(documents(spark, rows), "doc_id", "text", size, percent)) == brute_force(rows, size, percent)


def test_large_groups_are_split_and_stay_whole(spark, monkeypatch):
    monkeypatch.setattr("strata.llm.shingle_join.PART_BYTES", 4000)
    rng = random.Random(6)
    base = words(rng, 120).split()
    rows = [(n, " ".join(base[:100] + [f"{n % 40}-{i}" if i < n % 23 else w for i, w in enumerate(base[100:])])) for n in range(150)]
    assert result(linked_documents(documents(spark, rows), "doc_id", "text", 4, 85)) == brute_force(rows, 4, 85)


def test_no_comparison_holds_a_whole_large_group(spark, monkeypatch):
    def bounded(sets, *others):
        assert len(sets) <= 100, f"{len(sets)} sets at once"
        return link_group(sets, *others)

    monkeypatch.setattr("strata.llm.shingle_join.PART_BYTES", 4000)
    monkeypatch.setattr("strata.llm.shingle_join.link_group", bounded)
    rng = random.Random(12)
    template = words(rng, 20)
    rows = [(n, f"{template} {words(rng, 20)}") for n in range(300)]
    rows += [(1000 + n, f"{rows[n][1]} more") for n in range(0, 300, 7)]
    assert result(linked_documents(documents(spark, rows), "doc_id", "text", 4, 85)) == brute_force(rows, 4, 85)


def test_similar_sets_share_zones():
    rng = np.random.default_rng(1)
    for size in (1, 2, 5, 7, 12, 30, 100, 700, 5000):
        for _ in range(60):
            one = np.unique(rng.integers(0, 2**64, size, np.uint64))
            other = np.unique(np.r_[one[rng.permutation(size)[: size - int(size * 0.08)]],
                                    rng.integers(0, 2**64, int(size * 0.06), np.uint64)])
            if similar(one, other, 85):
                assert set(zone_keys(one, 85)) & set(zone_keys(other, 85))


def test_all_small_similar_sets_meet():
    rng = np.random.default_rng(2)
    for percent in (80, 85):
        for size in range(4, 45):
            for other_size in range(size, 100 * size // percent + 1):
                common = -(-percent * (size + other_size) // (100 + percent))  # the fewest that make them similar
                if common > size:
                    continue
                for _ in range(200 if size <= 20 else 10):
                    drawn = rng.integers(0, 2**64, size + other_size - common, np.uint64)
                    one, other = np.sort(drawn[:size]), np.sort(drawn[size - common :])
                    assert similar(one, other, percent)
                    assert set(zone_keys(one, percent).tolist()) & set(zone_keys(other, percent).tolist())


def test_tree_finds_all_groups():
    rng = random.Random(9)
    shingler = Shingler(4)
    sets = [shingler(text.encode()) for _, text in near_copies(rng, 40)]
    links, _ = link_group(sets, 0, 85, hosted=True)
    joined = {(i, j) for i in range(len(sets)) for j in range(i) if similar(sets[i], sets[j], 85)}

    def groups(pairs):
        group = list(range(len(sets)))
        for i, j in pairs:
            old, new = group[i], group[j]
            group = [new if g == old else g for g in group]
        return [group.index(g) for g in group]

    assert groups(links) == groups(joined) and len(links) < len(sets)


def test_texts_that_only_share_a_phrase_are_not_compared_in_pairs(monkeypatch):
    compared = []
    monkeypatch.setattr("strata.llm.shingle_join.similar", lambda *pair: compared.append(1) or similar(*pair))
    rng, shingler = random.Random(4), Shingler(4)
    phrase = words(rng, 12)
    texts = [f"{phrase} " + " ".join(f"{n}-{i}" for i in range(20)) for n in range(600)]  # made-up texts
    texts += [f"{text} more" for text in texts[:5]]
    sets = [shingler(text.encode()) for text in texts]
    links, _ = link_group(sets, 1, 85, hosted=True)
    assert sorted(map(sorted, links)) == [[n, 600 + n] for n in range(5)]
    assert len(compared) < 2 * len(sets)
    assert set(Company(sets, 85).members.tolist()) == {*range(5), *range(600, 605)}


def test_words_are_parted_by_white_space_only():
    shingler = Shingler(1)
    long = b"x" * 300
    text = b"\x0b Ab\tab aB\x0c\x1c ba b " + long + b"\n" + long + b"y\r\n" + "\u00e9\u00a0".encode()
    assert len(shingler(text)) == len(set(text.lower().split()))
    assert len(shingler(b" \n")) == len(shingler(None)) == 0
    assert shingler(b"ab " + long).tolist() == shingler(long + b"\nAB").tolist()


def test_components_of_chains_and_stars(spark):
    from strata.sources.sinks import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    edges = [(i, i + 1) for i in range(50)] + [(100, n) for n in range(101, 120)] + [(7, 7), (300, 200), (200, 300)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(51)} | {n: 100 for n in range(100, 120)} | {200: 200, 300: 200}


def test_empty_table(spark):
    assert linked_documents(documents(spark, []), "doc_id", "text").collect() == []
