"""Removal of passages that repeat across the corpus, by hashing lines and their sentences.

Every line is cut into units that end with a sentence. Their normalised forms are
hashed, equal digests meet across the corpus, and the occurrence in the document with
the smallest id stays. Elsewhere, stretches of repeated units that are long enough
are taken out; where they stood in the original text is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm.common import read_table, stored

#: A unit: up to the end of a sentence or line, with the white space after it. Marks within a word end no sentence.
_UNIT = re.compile(r"(?:[^\n.!?]++|[.!?]++(?!\s))*+[.!?]*+\s*+")
#: Words that a unit needs to count as repeated by itself; shorter ones only join what surrounds them.
UNIT_WORDS = 4


def units(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and normalised form (lower case, single spaces) of each unit; together they cover the text."""
    for found in _UNIT.finditer(text):
        if found.end() > found.start():
            yield found.start(), found.end(), " ".join(found[0].lower().split())


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows ``doc_id, unit, high, low`` for each unit of enough words, in pieces of bounded size."""
    ids, numbers, digests = [], [], []

    def piece() -> pd.DataFrame:
        both = np.frombuffer(b"".join(digests), ">i8").astype(np.int64).reshape(-1, 2)
        return pd.DataFrame({"doc_id": ids, "unit": numbers, "high": both[:, 0], "low": both[:, 1]})

    for frame in frames:
        for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
            for number, (_, _, plain) in enumerate(units(text)):
                if plain.count(" ") >= UNIT_WORDS - 1:
                    ids.append(doc_id)
                    numbers.append(number)
                    digests.append(xxhash.xxh3_128_digest(plain.encode("utf-8", "surrogatepass")))
            if len(ids) >= 200_000:
                yield piece()
                ids, numbers, digests = [], [], []
    if ids:
        yield piece()


def repeated_stretches(text: str, repeated: np.ndarray, least_words: int) -> list[tuple[int, int]]:
    """Start and end of each stretch of repeated units with at least ``least_words`` words.

    ``repeated`` holds the numbers of units that occur earlier in the corpus. Units too
    short to count by themselves belong to a stretch if repeated ones surround them.
    """
    wanted, out = set(repeated.tolist()), []
    start = end = n = waiting = 0
    for number, (a, b, plain) in enumerate(units(text)):
        size = plain.count(" ") + bool(plain)
        if number in wanted:
            if not n:
                start, waiting = a, 0
            end, n, waiting = b, n + size + waiting, 0
        elif size < UNIT_WORDS:
            waiting += size
        else:
            if n >= least_words:
                out.append((start, end))
            n = waiting = 0
    if n >= least_words:
        out.append((start, end))
    return out


def remove_repeats(docs: DataFrame, least_words: int = 30, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the passages that an earlier document also has.

    Returns one row per row of ``docs``: ``doc_id``, ``text`` (what is left, never
    null), ``n_removed`` and ``removed``, the stretches taken out as ``start, end`` in
    code points of the original text. The document with the smallest id keeps a
    passage, at its first place. Null and empty texts stay empty, rows that repeat an id
    lose the same passages, rows without an id are left as they are, and an empty table
    gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    hashed = texts.where("doc_id is not null").mapInPandas(_digests, "doc_id long, unit int, high long, low long")
    found = stored(hashed, "text-units")
    # Copies merge within each task before the shuffle, so a line of every document is cheap here.
    first = found.groupBy("high", "low").agg(F.min(F.struct("doc_id", "unit")).alias("first"), F.count(F.lit(1)).alias("_n"))
    first = stored(first.where("_n > 1").select("high", "low", "first"), "repeated-units")
    later = found.join(first, ["high", "low"]).where(F.struct("doc_id", "unit") > F.col("first"))
    lost = later.groupBy("doc_id").agg(F.collect_set("unit").alias("_units"))

    @F.pandas_udf("text string, removed array<struct<start:int,end:int>>")
    def cut(text: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        left, removed = [], []
        for whole, repeated in zip(text, numbers, strict=True):
            spans = [] if repeated is None else repeated_stretches(whole, np.asarray(repeated), least_words)
            edges = [0, *(x for span in spans for x in span), len(whole)]
            left.append("".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append([{"start": a, "end": b} for a, b in spans])
        return pd.DataFrame({"text": left, "removed": removed})

    return (
        texts.join(lost, "doc_id", "left")
        .select("doc_id", cut("text", "_units").alias("_cut"))
        .select("doc_id", "_cut.text", F.size("_cut.removed").alias("n_removed"), "_cut.removed")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of 30 words or more that an earlier document has, and where these stood."""
    return remove_repeats(read_table(spark, data_dir, "documents"))
