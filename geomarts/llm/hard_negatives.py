"""Hard negatives for contrastive training, scored exactly by subset-sum tables.

Vectors are whole numbers. For every eight dimensions of an anchor a table holds the sums
of all 256 subsets of its eight components. A candidate's numbers are split into bit planes,
eight dimensions packed into one byte, so a byte looks up what these dimensions add to the
inner product in one plane; planes are added with shifts. This is the inner product itself,
without rounding.

Every pair of an anchor and a row is scored once: pairs of one label when positives are
chosen, all others when negatives are. Anchors and rows meet in cells of bounded size, and
each cell keeps only its best pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.llm.common import stored

#: Rows and anchors that meet in one task at a time.
ROWS_PER_CELL = 4096
ANCHORS_PER_CELL = 1024
#: Anchors and rows whose scores are summed in one piece, small enough for the processor's cache.
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 256, 512
#: Largest component of a vector, so that scores and their order fit into 64 bits.
LARGEST = 2**20


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of whole eights of dimensions; shorter ones end in zeros."""
    width = -(-max(map(len, vectors), default=0) // 8) * 8
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    if out.size and np.abs(out).max() > LARGEST:
        raise ValueError(f"a component of a vector is larger than {LARGEST}")
    return out


def packed_planes(rows: np.ndarray) -> np.ndarray:
    """Bit planes (plane, row, eight dimensions) of whole numbers in two's complement, highest plane first."""
    highest = max(int(rows.max(initial=0)), ~int(rows.min(initial=0))).bit_length()
    return np.stack([np.packbits((rows >> p) & 1, axis=1, bitorder="little") for p in range(highest, -1, -1)])


def subset_sums(anchors: np.ndarray, dtype) -> np.ndarray:
    """Table (eight dimensions, byte, anchor) of the sums of an anchor's components that a byte selects."""
    parts = anchors.T.reshape(-1, 8, len(anchors)).astype(dtype)
    sums = np.zeros((len(parts), 256, len(anchors)), dtype)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + parts[:, bit, None]
    return sums


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products (anchor, row) of two matrices of whole numbers."""
    width = max(anchors.shape[1], rows.shape[1])
    anchors, rows = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (anchors, rows))
    out = np.zeros((len(anchors), len(rows)), np.int64)
    if not out.size or not width:
        return out
    planes = packed_planes(rows)
    most = int(np.abs(anchors).sum(axis=1).max()) << len(planes)
    dtype = np.int32 if most < 2**31 else np.int64
    for a in range(0, len(anchors), ANCHORS_AT_ONCE):
        sums = subset_sums(anchors[a : a + ANCHORS_AT_ONCE], dtype)
        for r in range(0, len(rows), ROWS_AT_ONCE):
            piece = planes[:, r : r + ROWS_AT_ONCE]
            total = np.zeros((piece.shape[1], sums.shape[2]), dtype)
            for n, plane in enumerate(piece):
                for part, table in enumerate(sums):
                    total += table[plane[:, part]]
                # The highest plane counts negatively in two's complement.
                total = -total if n == 0 else total
                if n < len(piece) - 1:
                    total <<= 1
            out[a : a + ANCHORS_AT_ONCE, r : r + ROWS_AT_ONCE] = total.T
    return out


def _in_order(scores: np.ndarray) -> np.ndarray:
    """One number for each score and its column, which rises with the score and falls with the column."""
    columns = scores.shape[1]
    return scores * columns + np.arange(columns - 1, -1, -1)


def _positives(most: int):
    """A function that finds a cell's best rows of each anchor's label."""

    def find(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int]] = []
        rows = rows.sort_values("id")
        by_label = dict(iter(rows.groupby("label")))
        for label, group in anchors.groupby("label"):
            if (same := by_label.get(label)) is None:
                continue
            ids, own = same["id"].to_numpy(), group["id"].to_numpy()
            order = _in_order(inner_products(_matrix(group["vector"]), _matrix(same["vector"])))
            # One more than asked for, as an anchor is no positive of its own.
            best = np.sort(order, axis=1)[:, ::-1][:, : most + 1]
            for anchor, row in zip(own, best, strict=True):
                scores, at = row // len(ids), len(ids) - 1 - row % len(ids)
                chosen = [(anchor, ids[i], s) for i, s in zip(at, scores, strict=True) if ids[i] != anchor]
                found += chosen[:most]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])

    return find


def _negatives(most: int, low: int, high: int):
    """A function that finds a cell's best rows of other labels for each anchor and positive."""

    def find(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int, int, int]] = []
        rows = rows.sort_values("id")
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        vectors = _matrix(rows["vector"])
        for a in range(0, len(anchors), ANCHORS_AT_ONCE):
            some = anchors.iloc[a : a + ANCHORS_AT_ONCE]
            order = _in_order(inner_products(_matrix(some["vector"]), vectors))
            order[some["label"].to_numpy()[:, None] == labels] = np.iinfo(np.int64).min
            order.sort(axis=1)
            for anchor, positives, row in zip(some["id"], some["positives"], order, strict=True):
                for positive in positives:
                    score = positive["positive_score"]
                    least, largest = -((-low * score) // 100), (high * score) // 100
                    first, end = np.searchsorted(row, [least * len(ids), (largest + 1) * len(ids)])
                    for place in row[max(first, end - most) : end][::-1]:
                        other = ids[len(ids) - 1 - place % len(ids)]
                        found.append((anchor, positive["positive_id"], other, score, place // len(ids)))
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    return find


def whole_vectors(df: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, label, vector``: each component times ``scale``, rounded down.

    Rows without an id or a label, and vectors with a null or non-finite component, are left
    out. Of rows that repeat an id, the one with the smallest label and vector stays.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = df.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    numbers = F.transform(vector_col, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("int"))
    narrow = usable.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), numbers.alias("vector"))
    return narrow.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("_row")).select("id", "_row.label", "_row.vector")


def _best(pairs: DataFrame, keys: list[str], score: str, other: str, most: int) -> DataFrame:
    """The ``most`` highest scores of each key with their rank, ties by the smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), other)
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels within a band.

    ``anchors`` is a condition on ``id`` that selects the anchors. A positive is one of the
    ``positives`` highest scores among other rows of the anchor's label. A hard negative has
    another label and a score of ``low`` to ``high`` percent of the positive's; the
    ``negatives`` highest are returned, ranked from 1. Ties go to the smaller id.

    Columns: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    See :func:`whole_vectors` for rows that take no part. Vectors of different lengths are
    compared as if the shorter one ended in zeros. An anchor without positives, or an empty
    table, gives no rows. Other columns of ``vectors`` are ignored.
    """
    rows = stored(whole_vectors(vectors, scale, id_col, vector_col, label_col), "whole-vectors")
    n, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if(anchors)).first()
    cells, blocks = n // ROWS_PER_CELL + 1, n_anchors // ANCHORS_PER_CELL + 1
    cell, block = F.pmod(F.xxhash64("id"), F.lit(cells)), F.pmod(F.xxhash64("id"), F.lit(blocks))
    every = lambda k: F.explode(F.sequence(F.lit(0), F.lit(k - 1)))
    met = rows.withColumn("_cell", cell.cast("int")).withColumn("_block", every(blocks)).groupBy("_cell", "_block")

    def search(asking: DataFrame, find, schema: str) -> DataFrame:
        asking = asking.withColumn("_block", block.cast("int")).withColumn("_cell", every(cells))
        return asking.groupBy("_cell", "_block").cogroup(met).applyInPandas(find, schema)

    asked = rows.where(anchors)
    near = search(asked, _positives(positives), "anchor_id long, positive_id long, positive_score long")
    near = _best(near, ["anchor_id"], "positive_score", "positive_id", positives)
    chosen = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = stored(asked.join(chosen, "id"), "anchors-with-positives")
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    hard = search(asked, _negatives(negatives, low, high), schema)
    return _best(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
