"""Near duplicates by shingle similarity against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from geomarts.llm import superminhash

DOCS = "doc_id long, text string, component_id int, band string"


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    runs = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
    return frozenset(runs or ({tuple(words)} if words else ()))


def direct(rows, width=2, percent=80):
    """The size of each document's set and its group, from all pairs."""
    sets = {i: shingles(text, width) for i, text, *_ in rows}
    group = {i: i for i in sets}
    for i, s in sets.items():
        for j, t in sets.items():
            if i < j and s and 100 * len(s & t) >= percent * len(s | t) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {(i, len(s), group[i]) for i, s in sets.items()}


def test_shingles_of_odd_texts():
    texts = ["", " \t", "One", "a b", "A  B\x0bc", "a b a b a b", "x" * 1000 + " y", "x" * 999 + "z y", "x\0 y", "x y", "é x y", "a\x1cb c", "eightlet eightlets", "w " * 3000]
    for width in (1, 2, 5):
        hashes, counts = superminhash.shingle_sets(texts, width)
        sets = np.split(hashes, np.cumsum(counts)[:-1])
        known = {}
        for text, found in zip(texts, sets, strict=True):
            exact = shingles(text, width)
            assert len(exact) == len(found)
            assert known.setdefault(tuple(found), exact) == exact
        assert len(np.unique(hashes)) == len(frozenset().union(*(shingles(t, width) for t in texts)))


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    for size in (3, 40, 3000):
        agree = []
        for _ in range(60):
            x = rng.integers(0, 2**63, size * 5 // 4, dtype=np.uint64)
            both = np.concatenate([x[:size], x[-size:]])
            a, b = superminhash.signatures(both, np.array([size, size]), 125)
            assert superminhash._EMPTY not in a
            agree.append((a == b).mean())
        common = len(np.intersect1d(x[:size], x[-size:]))
        assert abs(np.mean(agree) - common / len(x)) < 0.05


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(superminhash, "SHINGLES_PER_TASK", 2_000)
    monkeypatch.setattr(superminhash, "HUBS", 2)
    rng = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(3000)])
    rows = []
    # Many near copies of one text, whose pairs lie on both sides of the limit, and chains of small steps.
    base = rng.choice(words, 60)
    for _ in range(150):
        copy = base.copy()
        copy[rng.integers(0, 60, rng.integers(0, 7))] = rng.choice(words, 1)
        rows.append(" ".join(copy))
    for _ in range(8):
        text = rng.choice(words, 80)
        for _ in range(10):
            text[rng.integers(0, 80, 4)] = rng.choice(words, 4)
            rows.append(" ".join(text))
    rows += ["", None, " ", "one", "One", "one two", "one  TWO", "w1 " * 500, "w1 w1"] + rows[:30]
    numbered = [(i, t, None, "x") for i, t in enumerate(rows)]
    found = superminhash.near_duplicates(spark.createDataFrame(numbered, DOCS), width=2).collect()
    assert len(found) == len(rows) and set(map(tuple, found)) == direct(numbered)


def test_odd_tables(spark):
    assert superminhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(None, "a b c", 1, "x"), (None, "", 1, "x"), (4, "a b c", 1, "x"), (4, "a b c", 1, "x"), (None, "d", 1, "x")]
    found = superminhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(str, (r.component_id for r in found))) == ["4", "4", "4", "None", "None"]
