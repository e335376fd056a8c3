"""Very long texts and empty tables: counts stay exact and times stay linear."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from geomarts.llm import quality, secrets, substrings

DOCS = "doc_id long, text string, lang string, source string"


def test_repeated_words_of_a_very_long_text(spark):
    # Numbers never repeat, but for one window of three words at the start and the end.
    count = 4_000_000
    text = F.concat(F.lit("a b c "), F.array_join(F.sequence(F.lit(1), count + F.col("id")), " "), F.lit(" a b c"))
    one = spark.range(1).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"), F.lit("x").alias("source"))
    (row,) = quality.text_statistics(one).collect()
    assert (row.n_words, row.n_repeat_words) == (count + 6, 6)


def test_a_long_run_of_dots_is_one_unit():
    text = "Some words first. " + "." * 1_000_000 + "a"
    began = time.monotonic()
    assert [(a, b) for a, b, _ in substrings.units(text)] == [(0, 18), (18, len(text))]
    assert time.monotonic() - began < 5


def test_repeats_equal_a_direct_search(spark):
    """Every sentence of eight words that an earlier document has goes, whatever stands around it."""
    sentence = lambda i: " ".join(f"w{i}x{k}" for k in range(8)) + "."
    places = [[1, 2, 3], [4, 2, 5], [3, 3, 6], [7], [6, 1, 8, 9], [9]]
    rows = [(i, " ".join(map(sentence, some)), "", "") for i, some in enumerate(places)]
    found = {r.doc_id: r.text.split() for r in substrings.remove_repeats(spark.createDataFrame(rows, DOCS), least_words=8).collect()}
    seen: set[int] = set()
    for i, some in enumerate(places):
        left = []
        for s in some:
            left += [] if s in seen else sentence(s).split()
            seen.add(s)
        assert found[i] == left


def test_nothing_is_learned_from_no_findings(spark):
    docs = spark.createDataFrame([(1, "password=made-up-for-the-test", "", "")], DOCS)
    none = spark.createDataFrame([], "value string, before string, after string, path string, secret int")
    (row,) = secrets.scan_secrets(docs, none).collect()
    assert row.probability is None and row.secret is None
    assert secrets.scan_secrets(docs.limit(0), none).count() == 0
