"""The corpus pipeline on a small made-up corpus, and direct computations of what its stages use."""

from __future__ import annotations

import hashlib

import corpus_pipeline
import numpy as np
import xxhash
from tokenizers import Tokenizer

from geomarts.llm import bpe, exact_dedup, mixing, sharding, simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_corpus():
    """Documents with copies, near copies and toxic ones; the toxic word is made up for the test."""
    rng = np.random.default_rng(11)
    some = lambda n: " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))
    texts = {i: some(int(rng.integers(40, 90))) for i in range(600)}
    toxic = {i for i in texts if i % 4 == 3}
    for i in toxic:
        words = texts[i].split()
        words[len(words) // 2] = "vilethings"
        texts[i] = " ".join(words)
    texts |= {1000 + i: texts[i] for i in range(0, 40, 4)}
    long = some(3000)
    texts |= {2000: long, 2001: long + " end"}
    return texts, toxic


def test_every_stage_takes_effect(spark, scratch):
    texts, toxic = made_up_corpus()
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(600)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in found}
    assert len(kept & toxic) <= 3 and not kept & set(range(0, 40, 4)) and len(kept & {2000, 2001}) == 1
    clean = set(texts) - toxic - set(range(0, 40, 4)) - {2000, 2001}
    # The mix leaves out a part of a source only if its target is smaller than the source.
    assert len(clean - kept) <= 0.02 * len(clean)
    library = Tokenizer.from_file(bpe.tokenizer_file())
    assert all(r.token_ids == library.encode(texts[r.doc_id], add_special_tokens=False).ids and r.n_tokens == len(r.token_ids) for r in found)


def test_round_trips_equal_the_library(spark):
    texts = ["", None, "One two's THREE", "naïve 漢字 😀 <|endoftext|>", "x" * 5000]
    frame = spark.createDataFrame([(i, t, "", "", 0) for i, t in enumerate(texts)], DOCS)
    path = bpe.tokenizer_file()
    library = Tokenizer.from_file(path)
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for row in bpe.round_trip(frame, path).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.trip.n_tokens, row.trip.ids_sha256, row.trip.decoded_sha256) == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))


def test_fingerprints_equal_a_count_of_bits():
    for text in ["", "One", "a b", "A b c", "a b c a b c a b d", "é ß c d \x0b e"]:
        words = text.encode().lower().split()
        runs = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_exact_groups_equal_a_direct_grouping(spark):
    rng = np.random.default_rng(12)
    rows = [(i, [None, "", "a", "A", "a ", "b" * 300][rng.integers(6)], "", "", 0) for i in range(120)]
    groups: dict[str, list[int]] = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    expected = {(i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    found = exact_dedup.mark_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found} == expected and len(found) == len(rows)


def test_targets_equal_refilling_source_by_source(spark):
    sizes = {"a": 100, "b": 5000, "c": 40, "d": 900, None: 10}
    weight = dict(zip(sizes, (5.0, 2.0, 1.0, 5.0, 2.0), strict=True))
    left, target, open_sources = 1.5 * sum(sizes.values()), {}, set(sizes)
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if level * weight[s] > 2 * sizes[s]}
        for s in over or open_sources:
            target[s] = 2.0 * sizes[s] if over else level * weight[s]
        left -= sum(target[s] for s in over)
        open_sources -= over or open_sources
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1), 1.5, 2.0).collect()
    assert {r.source: round(r.target, 6) for r in found} == {s: round(t, 6) for s, t in target.items()}


def test_shards_equal_a_permutation_of_sorted_rows(spark):
    placed = sharding.assign_shards(spark.range(500).withColumnRenamed("id", "doc_id"), ["doc_id"], 7, seed=3).collect()
    order = sharding.permuted(np.arange(500), 500, 3)
    assert all((r.shard, r.slot) == (order[r.row_number] % 7, order[r.row_number] // 7) for r in placed)
