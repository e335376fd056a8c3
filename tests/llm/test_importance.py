"""Importance resampling against a direct computation over all runs of words."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np

from geomarts.llm import importance

DOCS = "doc_id long, text string, rank int, _range string"
#: Separators of every kind, digits, letters beyond ASCII, a word of many bytes, and texts without words.
TEXTS = ["Hello, World foo", "", "a", "--- !", "éx\x00y Z9_z", "a b " * 5 + "w" * 70_000 + " q z\x7fz", "ÀB à́b\n\tc", None]


def runs(text: str | None) -> list[bytes]:
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return [b" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_every_run_has_its_own_crc():
    counts, found = importance.run_crcs([t or "" for t in TEXTS])
    assert Counter(int(c) for crcs, whole in found for c in crcs[whole]) == Counter(crc32(r) for t in TEXTS for r in runs(t))
    assert counts.tolist() == [sum(b" " not in r for r in runs(t)) for t in TEXTS]


def test_drawn_documents_equal_a_direct_computation(spark, monkeypatch):
    monkeypatch.setattr(importance, "WORDS_AT_ONCE", 100)
    rng = np.random.default_rng(4)
    vocabulary = [f"w{i}" for i in range(40)]
    some = lambda n, p: " ".join(rng.choice(vocabulary, n, p=p / p.sum()))
    even, skewed = np.ones(40), np.arange(40.0)
    docs = [(i, some(int(rng.integers(1, 60)), even), 1, "x") for i in range(300)]
    docs += [(300 + i, docs[0][1], 1, "x") for i in range(100)] + [(1000 + i, t, None, None) for i, t in enumerate(TEXTS)]
    target = [some(50, skewed) for _ in range(20)] + [None, ""]
    frame = spark.createDataFrame(docs, DOCS)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    rows = importance.rank_by_importance(frame, goal, percent=10, buckets=500).collect()

    bucket = lambda texts: Counter(crc32(r) % 500 for t in texts for r in runs(t))
    s, t = bucket(d[1] for d in docs), bucket(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)]
    expected = {}
    for i, text, *_ in docs:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[crc32(r) % 500] for r in runs(text))
        expected[i] = (len(runs(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    long = sorted((-expected[i][2], i) for i, text, *_ in docs if sum(b" " not in r for r in runs(text)) >= 20)
    rank = {i: n for n, (_, i) in enumerate(long[: len(long) // 10], 1)}
    assert {r.doc_id: (r.n_features, r.weight, r.score) for r in rows} == expected and len(rows) == len(docs)
    assert {r.doc_id: r["rank"] for r in rows if r["rank"]} == rank
    drawn = importance.draw_documents(frame, goal, percent=10, buckets=500)
    assert drawn.columns == frame.columns and {r.doc_id for r in drawn.collect()} == set(rank)


def test_odd_tables(spark):
    empty, goal = spark.createDataFrame([], DOCS), spark.createDataFrame([("a b",)], "text string")
    assert importance.rank_by_importance(empty, goal).count() == 0
    repeated = spark.createDataFrame([(None, "a b", 1, "x"), (1, "a b", 1, "x"), (1, "a b", 1, "x")], DOCS)
    rows = importance.rank_by_importance(repeated, empty, percent=100, least_words=2).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3]
