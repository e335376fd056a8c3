"""Importance resampling: draw documents so that their words come to look like a target's.

Features are runs of one to three words, hashed by CRC-32 into buckets. Each document, its
separators made single spaces, is scanned once and the CRC after every word is stored. The
CRC of any run then follows from the two stored values at its ends: shifting the first by the
run's length, in the arithmetic of polynomials over two elements, and adding it to the second
cancels all that stands before the run.

A bucket's gain is the logarithm of how much more frequent it is in the target than in the
corpus. Adding Gumbel noise to a document's summed gains and taking the highest totals draws
without replacement, in proportion to the documents' importance weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomarts.llm.common import read_table, stored

#: Longest run of words that is a feature.
LONGEST = 3
#: Words that are scanned before their features are computed together.
WORDS_AT_ONCE = 300_000

#: ASCII letters become lower case; all other ASCII characters but digits separate words.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: The CRC-32 of single bytes without the customary inversions: what a byte contributes when it is shifted out.
_STEP = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)


def _past_zero_byte(crc: np.ndarray) -> np.ndarray:
    return _STEP[crc & 255] ^ (crc >> 8)


def _shift_tables() -> np.ndarray:
    """Table (length, byte position, byte) of what each byte of a CRC becomes after 0 to 255 zero bytes."""
    one = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    return np.stack(list(accumulate(range(255), lambda crc, _: _past_zero_byte(crc), initial=one)))


_SHIFT = _shift_tables()


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


def shifted(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC as it is after ``lengths`` more zero bytes, without inversions."""
    short = (lengths & 255) << 10
    flat = _SHIFT.reshape(-1)
    out = flat[short + (crc & 255)] ^ flat[short + 256 + ((crc >> 8) & 255)]
    out ^= flat[short + 512 + ((crc >> 16) & 255)] ^ flat[short + 768 + (crc >> 24)]
    left, table = lengths >> 8, _past_zero_byte(_SHIFT[255])
    while left.any():
        odd = (left & 1).astype(bool)
        out[odd] = _apply(table, out[odd])
        left, table = left >> 1, _apply(table, table)
    return out


def run_crcs(texts: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The number of words of each text, and for each length of run its CRCs and where they hold.

    CRCs are given for every word that a run may start with, in the order of the texts;
    the second array tells which runs lie within one text.
    """
    ends: list[int] = []
    lengths: list[int] = []
    counts = np.zeros(len(texts), np.int64)
    scan = lambda crc, word: crc32(word, crc32(b" ", crc))
    for n, text in enumerate(texts):
        if words := text.encode("utf-8", "surrogatepass").translate(_NORMAL).split():
            ends += accumulate(words[1:], scan, initial=crc32(words[0]))
            lengths += map(len, words)
            counts[n] = len(words)
    end, length = np.array(ends, np.uint32), np.array(lengths, np.int64)
    text_of, first = np.repeat(np.arange(len(texts)), counts), (np.cumsum(counts) - counts)[counts > 0]
    # The CRC before a word: that after the word before it and a space.
    before = np.zeros_like(end)
    before[1:] = ~_past_zero_byte(~end[:-1] ^ np.uint32(32))
    before[first] = 0
    runs = []
    for k in range(min(LONGEST, len(end))):
        span = length if k == 0 else span[:-1] + 1 + length[k:]
        stop = len(end) - k
        runs.append((end[k:] ^ shifted(before[:stop], span), text_of[:stop] == text_of[k:]))
    return counts, runs


def _pieces(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in order, in lists of limited total length; a very long text stands alone."""
    piece, size = [], 0
    for text in texts:
        if size and size + len(text) > 6 * WORDS_AT_ONCE:
            yield piece
            piece, size = [], 0
        piece.append(text)
        size += len(text)
    yield piece


def feature_counts(texts: DataFrame, text_col: str, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. Only these ``buckets`` sums reach the driver."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for frame in frames:
            for piece in _pieces(frame["text"]):
                for crcs, whole in run_crcs(piece)[1]:
                    total += np.bincount(crcs[whole] % buckets, minlength=buckets)
        some = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": some, "features": total[some]})

    narrow = texts.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = narrow.mapInPandas(count, "bucket long, features long").groupBy("bucket").agg(F.sum("features").alias("features"))
    out = np.zeros(buckets, np.int64)
    for row in found.collect():
        out[row["bucket"]] = row["features"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of a bucket's share in the target over that in the corpus, rounded down.

    One feature is added to every bucket, so that none has a share of zero.
    """
    n, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    ratio = (target + 1.0) * (all_corpus + n) / ((corpus + 1.0) * (all_target + n))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``_weighed``: ``n_words, n_features, weight`` of each text."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        found = []
        for piece in _pieces(texts):
            counts, runs = run_crcs(piece)
            end, weight = np.cumsum(counts), np.zeros(len(piece), np.int64)
            for crcs, whole in runs:
                total = np.zeros(end[-1] + 1, np.int64)
                np.cumsum(np.where(whole, gains[crcs % len(gains)], 0), out=total[1 : len(crcs) + 1])
                total[len(crcs) + 1 :] = total[len(crcs)]
                weight += total[end] - total[end - counts]
            features = sum(np.maximum(counts - k, 0) for k in range(LONGEST))
            found.append(pd.DataFrame({"n_words": counts, "n_features": features, "weight": weight}))
        return pd.concat(found, ignore_index=True)

    return docs.withColumn("_weighed", weigh(F.coalesce(F.col(text_col), F.lit(""))))


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    least_words: int = 20,
    buckets: int = 10_000,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
) -> DataFrame:
    """The order in which documents are drawn to resemble ``target``.

    Of the documents with ``least_words`` words or more, ``percent`` percent are drawn. Returns
    one row per row of ``docs``: ``doc_id, n_features, weight, score, rank``, where ``rank``
    counts from 1 in the order of drawing and is null for documents not drawn. The noise
    depends on ``seed`` and the id alone, so reruns agree.

    A null text counts as empty and weighs 0; a null id is drawn like an empty one. Rows that
    repeat an id each take part. An empty table gives an empty result, and an empty target
    favours features that are rare in the corpus. Other columns of ``docs`` are ignored.
    """
    gains = bucket_gains(feature_counts(docs, text_col, buckets), feature_counts(target, target_text_col, buckets))
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.left(F.sha2(key, 256), F.lit(8)), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(2.0**32))))
    scored = importance_weights(narrow, gains).select(
        "doc_id", "_weighed.n_features", "_weighed.weight", (F.col("_weighed.weight") + noise).alias("score"),
        (F.col("_weighed.n_words") >= least_words).alias("_fit"),
    )
    # Ranges of the order, written once: a row's rank is its place in its range and the sizes of those before.
    order = [F.col("_fit").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    scored = stored(scored, "importance-scores")
    ranges = stored(scored.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "importance-ranges")
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.count_if("_fit").alias("_fits"))
    every = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_rows").over(every), F.lit(0)).alias("_start"))
    drawn = (ranges.where("_fit").count() * percent) // 100
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    rank = (F.col("_start") + F.col("_place")).cast("long")
    return (
        ranges.withColumn("_place", place)
        .join(F.broadcast(starts), "_range")
        .select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
    )


def draw_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that are drawn to resemble ``target``; see :func:`rank_by_importance`.

    Rows without an id are never drawn, since nothing tells them apart.
    """
    drawn = rank_by_importance(docs, target, id_col=id_col, **options).where("rank is not null")
    return docs.join(drawn.select(F.col("doc_id").alias(id_col)), id_col, "left_semi").select(*docs.columns)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to draw so that the corpus comes to look like the benchmark texts."""
    return rank_by_importance(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
