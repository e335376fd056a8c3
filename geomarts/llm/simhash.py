"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

Fingerprints that differ in at most r of 64 bits agree in all bits of at least
``BLOCKS - r`` of ``BLOCKS`` equal blocks. So every fingerprint is put into one shard
for each choice of that many blocks, keyed by their bits, and no link can cross
shards unseen. Each shard's fingerprints form BK-trees, whose children are keyed by
their Hamming distance to the parent; a search follows only edges whose distance is
within the radius of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm.common import key_of, read_table, stored
from geomarts.operators.social import connected_components

BLOCKS = 4
#: Fingerprints in one BK-tree; a larger shard gets several trees, in tasks of their own.
TREE_SIZE = 4096
#: Pairs of a search and a tree node that are compared at a time.
SEARCH_AT_ONCE = 1_000_000


def fingerprint(text: str, width: int = 3) -> int:
    """The 64-bit SimHash of a text's shingles of ``width`` words, repeats included.

    ASCII letters count as lower case and words end at ASCII white space. A text of
    fewer words is one shingle, a text without words has fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(width)), strict=False) if len(words) >= width else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``doc_id, bits`` of each document; ``bits`` is the fingerprint as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), of(F.coalesce(F.col(text_col), F.lit(""))).alias("bits"))


class BKTree:
    """A BK-tree over distinct 64-bit values, held in arrays and searched for many values at once."""

    def __init__(self, values: np.ndarray):
        self.values = values
        n = len(values)
        self.first, self.count = np.zeros(n, np.int64), np.zeros(n, np.int64)
        self.edges, self.children = np.zeros(max(n - 1, 0), np.int64), np.zeros(max(n - 1, 0), np.int64)
        used, open_nodes = 0, [np.arange(n)] if n else []
        while open_nodes:
            root, *_ = members = open_nodes.pop()
            below = members[1:]
            if not len(below):
                continue
            distance = np.bitwise_count(values[below] ^ values[root]).astype(np.int64)
            order = np.argsort(distance, kind="stable")
            edges, starts = np.unique(distance[order], return_index=True)
            groups = np.split(below[order], starts[1:])
            self.first[root], self.count[root] = used, len(edges)
            self.edges[used : used + len(edges)] = edges
            self.children[used : used + len(edges)] = [g[0] for g in groups]
            used += len(edges)
            open_nodes += groups

    def within(self, searched: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Index pairs (searched value, tree value) at most ``radius`` apart, in pieces."""
        waiting = [(np.arange(len(searched)), np.zeros(len(searched), np.int64))] if len(self.values) else []
        while waiting:
            who, node = waiting.pop()
            if len(who) > SEARCH_AT_ONCE:
                half = len(who) // 2
                waiting += [(who[:half], node[:half]), (who[half:], node[half:])]
                continue
            distance = np.bitwise_count(searched[who] ^ self.values[node]).astype(np.int64)
            near = distance <= radius
            if near.any():
                yield who[near], node[near]
            many = self.count[node]
            at = np.repeat(self.first[node] - np.cumsum(many) + many, many) + np.arange(many.sum())
            follow = np.abs(self.edges[at] - np.repeat(distance, many)) <= radius
            if follow.any():
                waiting.append((np.repeat(who, many)[follow], self.children[at[follow]]))


def _join(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots`` (of each node, the smallest of its group) after the links a-b."""
    while (apart := roots[a] != roots[b]).any():
        x, y = roots[a[apart]], roots[b[apart]]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (up := roots[roots]).tobytes() != roots.tobytes():
            roots = up
    return roots


def links_in_tree(members: np.ndarray, guests: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is within the radius among ``members``, or between a guest and a member.

    Instead of all pairs, which grow with the square of a dense group, it gives one
    link from each value to a representative of each group that it belongs to.
    """
    tree, roots = BKTree(members), np.arange(len(members))
    for a, b in tree.within(members, radius):
        roots = _join(roots, a, b)
    inner = np.flatnonzero(roots != np.arange(len(members)))
    left, right = [members[inner]], [members[roots[inner]]]
    for a, b in tree.within(guests, radius):
        pairs = np.unique(a * np.int64(len(members)) + roots[b])
        left.append(guests[pairs // len(members)])
        right.append(members[pairs % len(members)])
    return np.concatenate(left), np.concatenate(right)


def _search_shards(radius: int):
    """A function for ``mapInPandas`` over rows ``shard, tree, guest, bits`` sorted in that order."""

    def linked(members: list[np.ndarray], guests: np.ndarray) -> pd.DataFrame:
        a, b = links_in_tree(np.concatenate(members), guests, radius)
        return pd.DataFrame({"src": a.view(np.int64), "dst": b.view(np.int64)})

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, members = None, []
        none = np.array([], np.uint64)
        for frame in frames:
            bits, guest = frame["bits"].to_numpy().view(np.uint64), frame["guest"].to_numpy()
            keys = frame[["shard", "tree"]].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(frame)], strict=True):
                if lo == hi:
                    continue
                if key != (now := tuple(keys[lo])):
                    if members:
                        yield linked(members, none)
                    key, members = now, []
                own = ~guest[lo:hi]
                if own.any():
                    members.append(bits[lo:hi][own])
                if not own.all():
                    yield linked(members, bits[lo:hi][~own])
        if members:
            yield linked(members, none)

    return search


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``src, dst`` that connect all fingerprints (``bits``, distinct) within the radius."""
    size = 64 // BLOCKS
    masks = [sum(((1 << size) - 1) << (size * b) for b in chosen) for chosen in combinations(range(BLOCKS), BLOCKS - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shard = F.array(*(F.xxhash64(F.lit(n), F.col("bits").bitwiseAND(F.lit(m))) for n, m in enumerate(signed)))
    placed = distinct.select("bits", F.explode(shard).alias("shard"))
    trees = placed.groupBy("shard").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    trees = trees.select("shard", F.ceil(F.col("_n") / TREE_SIZE).cast("int").alias("_trees"))
    home = F.pmod(F.xxhash64("bits", F.lit("tree")), F.col("_trees")).cast("int")
    # A fingerprint is a member of one tree of its shard and a guest in the trees before it.
    rows = (
        placed.join(trees, "shard")
        .withColumn("_home", home)
        .withColumn("tree", F.explode(F.sequence(F.lit(0), F.col("_home"))))
        .select("shard", "tree", (F.col("tree") != F.col("_home")).alias("guest"), "bits")
    )
    return (
        rows.repartition("shard", "tree")
        .sortWithinPartitions("shard", "tree", "guest")
        .mapInPandas(_search_shards(radius), "src long, dst long")
    )


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: ``doc_id, bits, component_id``, the last
    being the smallest id in the group. Documents with equal fingerprints are in one
    group. A null text counts as empty; all texts without words share fingerprint
    zero. A null id joins groups but names one only if it has no other id. An empty
    table gives an empty result. ``radius`` is less than ``BLOCKS``.
    """
    marked = stored(fingerprints(docs, id_col, text_col, width), "fingerprints")
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    links = stored(near_links(distinct.select("bits"), radius).distinct(), "fingerprint-links")
    groups = connected_components(links).select(F.col("user_id").alias("bits"), F.col("component_id").alias("_group"))
    grouped = distinct.join(groups, "bits", "left").withColumn("_group", F.coalesce("_group", "bits"))
    # Written before they are joined, so that the rows of a very large group can be dealt to several tasks.
    names = stored(grouped.groupBy("_group").agg(F.min("least").alias("component_id")), "fingerprint-group-names")
    named = stored(grouped.join(names, "_group").select("bits", "component_id"), "fingerprint-names")
    return marked.join(named, "bits").select("doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Of rows that repeat this id, one stays.
    """
    found = near_duplicates(docs, width, radius, id_col, text_col)
    first = found.groupBy("component_id").agg(F.min("doc_id").alias("_id")).select(key_of(F.col("_id")).alias("_row"))
    return docs.withColumn("_row", key_of(F.col(id_col))).join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document: three-word shingles, at most two differing bits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
