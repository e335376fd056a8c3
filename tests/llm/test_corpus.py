"""Corpus operators on small made-up rows, against brute force, round trips and held-out labels."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geomarts.llm import bpe, exact_dedup, mixing, quality, secrets, sharding, simhash, substrings, toxicity, wrappers

DOCS = "doc_id long, text string, lang string, source string, size int"
#: Made-up texts: null, empty, blank, repeated rows, ties, a long one, and columns that clash with results.
ODD = [
    (1, None, "en", "a", 1), (2, "", "en", None, 2), (3, " \t\n", None, "b", 3), (4, "Same text here.", "en", "a", 4),
    (5, "Same text here.", "en", "a", 5), (5, "Same text here.", "en", "a", 5), (None, "no id at all", "de", "b", 6),
    (7, "word " * 30_000, "en", "b", 7), (8, "émigré naïve 漢字 😀 <|endoftext|>", "fr", "c", 8), (9, "one", "en", "c", None),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_shards_are_even_gapless_and_invertible(spark, odd, empty):
    df = spark.range(1003).select(F.col("id").alias("doc_id"))
    rows = sharding.assign_shards(df, ["doc_id"], 8, seed=4).collect()
    by_shard = Counter(r.shard for r in rows)
    assert max(by_shard.values()) - min(by_shard.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(p % 8, p // 8) for p in range(1003)}
    assert all(sharding.row_number_at(r.shard, r.slot, 1003, 8, 4) == r.row_number for r in rows[:50])
    again = sharding.assign_shards(df.repartition(7, "doc_id"), ["doc_id"], 8, seed=4).collect()
    assert set(rows) == set(again)
    placed = sharding.assign_shards(odd, ["doc_id", "text"], 3)
    assert placed.count() == len(ODD) and placed.select("row_number").distinct().count() == len(ODD)
    assert sharding.assign_shards(empty, ["doc_id"], 3).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 17, 64, 1000])
def test_permutation_is_a_bijection(n):
    there = sharding.permuted(np.arange(n), n, 9)
    assert sorted(there) == list(range(n))
    assert (sharding.permuted(there, n, 9, inverse=True) == np.arange(n)).all()


def test_apportionment_equals_highest_quotients(spark):
    targets = {"a": 5021.0, "b": 1999.0, "c": 640.0, "d": 10.0, "e": 0.0}
    frame = spark.createDataFrame(list(targets.items()), "source string, target double")
    found = mixing.block_quotas(frame, 64, 4).groupBy("source").agg(F.sum("blocks").alias("n")).collect()
    seats = Counter({s: 0 for s in targets})
    for _ in range(round(sum(targets.values()) / 64)):
        seats[max(targets, key=lambda s: targets[s] / (2 * seats[s] + 1))] += 1
    assert {r.source: r.n for r in found} == dict(seats)


def test_mix_meets_targets_within_limits(spark, odd, empty):
    rows = [(i, "w " * (1 + i % 97), "en", ["a", "b", "c", None][i % 4], 0) for i in range(2000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS), block_words=16).collect()
    total = sum(r.size for r in mixed)
    for _, group in itertools.groupby(sorted(mixed, key=lambda r: str(r.source)), key=lambda r: r.source):
        group = list(group)
        assert abs(sum(r.taken for r in group) - group[0].target) <= 16
        assert all(r.taken <= 2 * r.size for r in group)
    assert abs(sum(r.taken for r in mixed) - 1.5 * total) <= 64
    assert mixing.mix_sources(odd).count() == len(ODD)
    assert mixing.keep_mixed(odd).columns == odd.columns
    assert mixing.mix_sources(empty).count() == 0


def test_exact_duplicates(odd, empty):
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_duplicates(odd).collect()}
    assert (4, 5, 3, False) in found and (5, 5, 3, True) in found and (5, 5, 3, False) in found
    assert (1, 2, 2, False) in found and (2, 2, 2, True) in found and (None, None, 1, True) in found
    left = exact_dedup.drop_duplicates(odd)
    assert left.columns == odd.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 2, 3, 5, 7, 8, 9]
    assert exact_dedup.mark_duplicates(empty).count() == 0


def test_equal_digests_of_different_texts_are_told_apart(spark):
    rows = [(i, t, "en", "a", 0) for i, t in enumerate(["ab", "ac", "ab", "b", "ac", "ab"])]
    weak = lambda text: F.left(text, F.lit(1))
    found = exact_dedup.mark_duplicates(spark.createDataFrame(rows, DOCS), digest=weak).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == {(0, 5, 3), (2, 5, 3), (5, 5, 3), (1, 4, 2), (4, 4, 2), (3, 3, 1)}


def test_stream_resumes_where_it_stopped(spark, scratch):
    session = exact_dedup.stateful_session(spark)
    schema = "doc_id long, digest string, place string"
    arrive = lambda rows: spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    arrive([(1, "x", "f"), (2, "y", "f")])
    exact_dedup.follow_digests(session.readStream.schema(schema).parquet(f"{scratch}/in"), scratch)
    arrive([(3, "x", "g")])
    exact_dedup.follow_digests(session.readStream.schema(schema).parquet(f"{scratch}/in"), scratch)
    found = exact_dedup.latest_state(spark, scratch).collect()
    assert {tuple(r) for r in found} == {("x", 3, "g", 2), ("y", 2, "f", 1)}


def test_near_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 40)
    rng = np.random.default_rng(2)
    values = rng.integers(0, 2**63, 25, dtype=np.uint64)
    for _ in range(5):
        some = rng.choice(values, 100)
        values = np.unique(np.concatenate([values, some ^ (np.uint64(1) << rng.integers(0, 64, 100).astype(np.uint64))]))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    found = simhash.BKTree(values).within(values, 2)
    assert {p for a, b in found for p in zip(a.tolist(), b.tolist(), strict=True)} == set(map(tuple, np.argwhere(near).tolist()))

    def groups(links):
        root = {int(v): int(v) for v in values.view(np.int64)}
        for _ in root:
            before = dict(root)
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
            if root == before:
                return root

    bits = values.view(np.int64)
    frame = spark.createDataFrame([(int(v),) for v in bits], "bits long")
    links = [(r.src, r.dst) for r in simhash.near_links(frame, 2).collect()]
    assert groups(links) == groups([(int(bits[a]), int(bits[b])) for a, b in np.argwhere(near)])


def test_near_duplicates_of_odd_rows(odd, empty):
    found = {r.doc_id: r for r in simhash.near_duplicates(odd).collect()}
    assert found[1].component_id == found[3].component_id == 1 and found[1].bits == 0
    assert found[5].component_id == 4 and found[None].component_id is None
    assert simhash.drop_near_duplicates(odd).columns == odd.columns
    assert simhash.near_duplicates(empty).count() == 0


def test_tokens_equal_the_library(odd, empty):
    path = bpe.tokenizer_file()
    library = Tokenizer.from_file(path)
    rows = bpe.decode(bpe.encode(odd, path), path).collect()
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
    coder = bpe.WordEncoder(path)
    letters = ["abcdehinrst", "aab", "éüßİΣ ́", "'slmdtrev ", "0a-_.!<|>", "\x1c\x1f\x85\xa0x", "漢かカ😀"]
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list(letters[i % 7]), rng.integers(0, 90))) for i in range(3000)] + ["ab" * 4000]
    assert [list(x) for x in coder.encode(texts)] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert bpe.encode(empty, path).count() == 0


def test_tokens_of_every_latin_letter_equal_the_library():
    path = bpe.tokenizer_file()
    texts = [form.format(chr(c)) for c in range(0xA1, 0x250) for form in ("{0}", "{0}liyev", "Ma{0}a", "x{0}", "{0}'s 1{0}")]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [list(x) for x in bpe.WordEncoder(path).encode(texts)] == [e.ids for e in expected]


def test_text_statistics_equal_brute_force(spark, odd, empty):
    rng = np.random.default_rng(6)
    texts = ["".join(rng.choice(["a ", "b ", "cc\n", "#| ", "\n", "é "], rng.integers(0, 60))) for _ in range(200)]

    def counts(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        many = Counter(windows)
        repeated = {i + k for i, x in enumerate(windows) if many[x] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)

    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], DOCS).union(odd.where("doc_id is not null").selectExpr("doc_id + 1000", "text", "lang", "source", "size"))
    for r in quality.text_statistics(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(r.text)
    assert quality.judge_quality(odd).count() == len(ODD)
    assert quality.judge_quality(empty).count() == 0


def test_outliers_are_rejected_and_normal_texts_kept(spark):
    rng = np.random.default_rng(7)
    some = lambda n: " ".join("".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(n))
    rows = [(i, some(int(rng.integers(80, 300))), "en", "a", 0) for i in range(300)]
    rows += [(1000 + i, some(100).replace(" ", " ## "), "en", "a", 0) for i in range(30)]
    kept = {r.doc_id for r in quality.judge_quality(spark.createDataFrame(rows, DOCS)).where("kept").collect()}
    assert kept == set(range(300))


def test_small_languages_and_sources_are_judged_by_their_own_language(spark):
    rng = np.random.default_rng(9)
    some = lambda n, longest: " ".join("".join(rng.choice(list("abcdefghij"), rng.integers(2, longest))) for _ in range(n))
    rows = [(i, some(int(rng.integers(80, 300)), 9), ["da", "nl", "sv"][i % 3], "a", 0) for i in range(150)]
    rows += [(200 + i, some(int(rng.integers(80, 300)), 24), "fi", "a", 0) for i in range(15)]
    rows += [(300, some(100, 9), "da", "b", 0), (301, some(100, 9).replace(" ", " ## "), "da", "c", 0)]
    kept = {r.doc_id for r in quality.judge_quality(spark.createDataFrame(rows, DOCS)).where("kept").collect()}
    assert kept == {r[0] for r in rows} - {301}


def test_repeated_passages_go_and_offsets_hold(spark, odd, empty):
    words = lambda tag, n: " ".join(f"{tag}{i}" for i in range(n))
    shared = f"{words('s', 20)}. {words('t', 25)}. {words('u', 15)}."
    rows = [(1, f"{words('a', 30)}.\n{shared}\nEnd one.", "", "", 0), (2, f"Start. {shared} {words('b', 20)}.", "", "", 0), (3, words("c", 80), "", "", 0)]
    found = {r.doc_id: r for r in substrings.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[1].text == rows[0][1] and found[3].text == rows[2][1]
    (span,) = found[2].removed
    assert rows[1][1][span.start : span.end].strip() == shared and found[2].text == f"Start. {words('b', 20)}."
    assert substrings.remove_repeats(odd).count() == len(ODD)
    assert substrings.remove_repeats(empty).count() == 0


def test_gradients_and_held_out_toxicity(spark, odd):
    rng = np.random.default_rng(8)
    some = lambda n: ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n)]
    texts = [some(int(rng.integers(3, 120))) for _ in range(400)]
    labels = np.arange(400) % 4 == 0
    for text in itertools.compress(texts, labels):
        text[int(rng.integers(len(text)))] = "vilething" + some(1)[0][:2]
    texts = [" ".join(t) for t in texts]
    network = toxicity.Network()
    network.learn(texts[:300], labels[:300].astype(np.float32))
    right = (network.scores(texts[300:]) >= 0.7) == labels[300:]
    assert right.mean() >= 0.97
    scores = odd.select(toxicity.toxicity(network, F.col("text")).alias("s")).collect()
    assert len(scores) == len(ODD) and all(0 <= r.s <= 1 for r in scores)

    vocabulary = toxicity.Vocabulary(texts[:6])
    rows, known = vocabulary.windows()[0][:6], np.array([1.0, 0, 1, 0, 1, 0])
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}

    def loss():
        p = toxicity._sigmoid(network.run(network.inputs(vocabulary), rows))
        return -(known * np.log(p + 1e-12) + (1 - known) * np.log(1 - p + 1e-12)).mean()

    for name in ("pool", "ahead_new", "back_gates", "ahead_in"):
        gradient, weight = network.gradients(vocabulary, rows, known)[name], network.weights[name]
        at = np.unravel_index(np.argmax(np.abs(gradient)), gradient.shape)
        weight[at] += 1e-3
        up = loss()
        weight[at] -= 2e-3
        assert (up - loss()) / 2e-3 == pytest.approx(gradient[at], rel=0.05, abs=1e-4)
        weight[at] += 1e-3


def test_secrets_are_found_and_false_findings_removed(spark, odd):
    """All secrets here are made up from hashes."""
    digest = lambda i: hashlib.sha256(str(i).encode()).hexdigest()
    number = lambda i: str(int(digest(i), 16))[:16]
    findings = [(digest(i)[:32], "the token = \"", '" and', "src", 1) if i % 2 else (number(i), "call number ", " now", "src", 0) for i in range(400)]
    labelled = spark.createDataFrame(findings, "value string, before string, after string, path string, secret int")
    docs = spark.createDataFrame([(1000 + i, f'Some é text token = "{digest(5000 + i)[:32]}" or number {number(7000 + i)} now', "", "src", 0) for i in range(50)], DOCS)
    found = secrets.scan_secrets(docs.union(odd), labelled).collect()
    assert len(found) == 100 and all(r.secret == (r.length == 32) for r in found)
    assert {r.start for r in found if r.secret} == {21}


def test_assigned_values_of_any_form_are_candidates(spark):
    """All credentials here are made up for the test."""
    texts = {
        "é password=Tr0ub4dor now": ["Tr0ub4dor"], "password=CorrectHorseBattery, then": ["CorrectHorseBattery"], "pwd: P@ss!w0rd#2024": ["P@ss!w0rd#2024"],
        '{"api_key": "a b", "Secret":"x"}': ["a b", "x"], "see ftp://joe:pw@host/a and http://tok@host": ["pw", "tok"], "/a?token=abc&b=1": ["abc"],
        'password="" and password: ': [], "my_secret_key_2024=abc 1234567890ab": ["abc", "1234567890ab"], "no names: here": [],
    }
    docs = spark.createDataFrame([(i, t, "", "src", 0) for i, t in enumerate(texts)], DOCS)
    found = secrets.candidates(docs).orderBy("doc_id", "start").collect()
    assert [[r.value for r in found if r.doc_id == i] for i in range(len(texts))] == list(texts.values())
    assert all(list(texts)[r.doc_id][r.start :].startswith(r.value) for r in found)


def test_words_on_both_sides_of_a_candidate_count(spark):
    found = spark.createDataFrame([("abc123", "one two three ", " Four, five six", "src")], "value string, before string, after string, path string")
    words = secrets.with_features(found, []).first()._words
    assert {"before two", "before three", "after four", "after five"} <= set(words) and "after six" not in words


PAGE = "<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><div><p>We post daily</p></div><div><h1>{0}</h1><p>Body &amp; {0}<br>more<p>last  {0}</div><div class='comments'><p>c {0}</div><footer>f</footer></body></html>"


def test_wrappers_drop_what_all_pages_of_a_host_share(spark):
    pages = [(i, f"http://a.example/{i}", PAGE.format(f"n{i}")) for i in range(12)] + [(50, None, None), (51, "x", ""), (51, "x", "")]
    found = {r.page_id: r for r in wrappers.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(found[i].text == f"n{i}\nBody & n{i} more\nlast n{i}" for i in range(12))
    assert found[50].text == found[51].text == "" and found[50].n_chars == 0
    assert wrappers.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
