"""Reproducible shuffling of a corpus into shards by a Feistel permutation.

Every row gets a global row number that depends only on the rows themselves. A
keyed Feistel network permutes these numbers; cycle walking keeps the result
within the number of rows. Position p of the shuffled order is slot ``p // n`` of
shard ``p % n``, so shard sizes differ by one row at most, slots have no gaps,
and :func:`row_number_at` computes which row lies in a given slot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomarts.llm.common import read_table

ROUNDS = 6
#: Rows that one task numbers: one window partition of the numbering holds about so many.
ROWS_PER_BUCKET = 200_000

_SHIFT = np.uint64(31)


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit integer hash of each value under a round key."""
    with np.errstate(over="ignore"):
        x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> _SHIFT)


def _round_keys(seed: int) -> list[int]:
    return [int(k) for k in np.random.default_rng(seed).integers(1, 2**63, ROUNDS)]


def permuted(numbers: np.ndarray, n: int, seed: int, inverse: bool = False) -> np.ndarray:
    """Each number of 0..n-1 moved to its place in the shuffled order, or back.

    The network works on the smallest even number of bits that holds n - 1, so at
    most three of four values fall outside and walk on until they are inside.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = _round_keys(seed)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        if inverse:
            for key in reversed(keys):
                left, right = right ^ (_mixed(left, key) & mask), left
        else:
            for key in keys:
                left, right = right, left ^ (_mixed(right, key) & mask)
        return (left << half) | right

    out = once(np.asarray(numbers).astype(np.uint64))
    while (outside := out >= np.uint64(n)).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def row_number_at(shard: int, slot: int, n_rows: int, n_shards: int, seed: int = 0) -> int:
    """The global row number of the row that lies in a slot of a shard."""
    return int(permuted(np.array([slot * n_shards + shard]), n_rows, seed, inverse=True)[0])


def with_row_numbers(df: DataFrame, by: list[str], n_rows: int) -> DataFrame:
    """Add ``row_number``, 0 to ``n_rows`` - 1, from the values of the columns ``by``.

    Rows are numbered within hash buckets, whose number grows with the rows, and
    shifted by the sizes of the buckets before. Rows equal in all of ``by`` are
    numbered among themselves in any order.
    """
    buckets = n_rows // ROWS_PER_BUCKET + 1
    keyed = df.withColumn("_hash", F.xxhash64(*by)).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    starts = starts.select("_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy("_hash", *by))
    return (
        keyed.withColumn("_place", place)
        .join(starts, "_bucket")
        .withColumn("row_number", F.col("_start") + F.col("_place") - 1)
        .drop("_hash", "_bucket", "_place", "_start")
    )


def assign_shards(df: DataFrame, by: list[str], n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to every row of ``df``.

    ``by`` names the columns that identify a row. The same rows get the same
    places in every run, however they are stored or partitioned. Nulls take part
    like any value, repeated rows get places of their own, and an empty table
    stays empty.
    """
    n = df.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), n, seed))

    at = with_row_numbers(df, by, n).withColumn("_at", place("row_number"))
    return (
        at.withColumn("shard", F.pmod("_at", F.lit(n_shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("_at") / n_shards).cast("long"))
        .drop("_at")
    )


def write_shards(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write rows with ``shard`` and ``slot`` to one folder per shard, in slot order within each file."""
    (
        df.withColumn("_file", F.floor(F.col("slot") / rows_per_file))
        .repartition("shard", "_file")
        .sortWithinPartitions("shard", "slot")
        .drop("_file")
        .write.partitionBy("shard")
        .parquet(path)
    )


def shuffled_document_shards(spark: SparkSession, data_dir: str, n_shards: int = 8, seed: int = 20) -> DataFrame:
    """Where each document goes when the corpus is shuffled into shards of equal row counts.

    Returns ``doc_id, size`` (UTF-8 bytes of the text plus one), ``text_crc32``,
    ``law`` (``rows``: shard counts differ by one at most), ``shard``, ``slot`` and
    ``grown_shard`` (null: row counts, not keys, decide). A null text counts as
    empty. Documents with equal texts are placed independently of each other.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(narrow, ["doc_id", "text_crc32", "size"], n_shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_number",
    )
