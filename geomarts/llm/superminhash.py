"""Near-duplicate documents by Jaccard similarity of word shingles, found with SuperMinHash.

A document's set of shingles is summed up in a signature. In round j every shingle puts the
value j plus a fraction at the j-th place of its own random permutation, and each place keeps
its smallest value. Later rounds only bring larger values, so a document is done as soon as
all its places are filled: after one round for a long text. As each shingle serves different
places in different rounds, the places are correlated and vary less than independent ones.

Signatures are cut into bands. Documents that agree in a band are compared on their full sets,
in two passes, so that a large group of near copies needs no comparison of all its pairs:

1. Every set joins the largest group it shares a band with and is compared with a few hubs of
   that group. Linked sets get a common label.
2. In every band where different labels still meet, the sets outside the most frequent label
   are compared with all others.

Together both passes decide every pair that shares a band, unless its two sets are already
connected. Groups are split by the size of their sets, so none has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm.common import read_table, stored
from geomarts.operators.social import connected_components

#: Places of a signature: bands times rows. At a similarity of 0.8 a pair shares no band with a chance of 1 in 20,000.
BANDS, ROWS = 25, 5
#: Sets of a group that all others are compared with in the first pass.
HUBS = 8
#: Shingles of a group that one task holds.
SHINGLES_PER_TASK = 2_000_000
#: Characters whose words are hashed together.
CHARACTERS_AT_ONCE = 1_000_000

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_EMPTY = np.uint64(2**64 - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The start and the hash of every word, read eight bytes at a time."""
    data = np.frombuffer(text + b" " * 8, np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data[: len(text) + 1]], prepend=True))
    start, end = edges[::2], edges[1::2]
    eights = np.ndarray(len(text) + 1, "<u8", data.data, strides=(1,))
    hashes, some, left = _mixed((end - start).astype(np.uint64)), np.arange(len(start)), end - start
    for n in range(0, 256, 8):
        part = eights[start[some] + n] & _LOW_BYTES[np.minimum(left[some] - n, 8)]
        hashes[some] = _mixed(hashes[some] ^ part)
        if not len(some := some[left[some] > n + 8]):
            return start, hashes
    for i in some:
        hashes[i] = xxhash.xxh64_intdigest(text[start[i] : end[i]], 1)
    return start, hashes


def shingle_sets(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of all texts, sorted within each text, and the number of each text.

    ASCII letters count as lower case and words end at ASCII white space. A text of fewer
    than ``width`` words is one shingle, a text without words has none.
    """
    coded = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    ends = np.cumsum([len(t) + 1 for t in coded])
    start, words = _word_hashes(b" ".join(coded))
    of = np.searchsorted(ends, start, "right")
    last = np.append(of[1:] != of[:-1], True)[: len(of)]
    first = np.append(True, last[:-1])[: len(of)]
    hashes, whole = _mixed(words), np.ones(len(words), bool)
    for k in range(1, width):
        stop = len(words) - k
        whole[max(stop, 0) :] = False
        if stop > 0:
            same = of[k:] == of[:stop]
            hashes[:stop][same] = _mixed(hashes[:stop][same] * np.uint64(3) + words[k:][same])
            whole[:stop] &= same
    counts = np.bincount(of, minlength=len(texts))
    keep = whole | (first & (counts[of] < width))
    hashes, of = hashes[keep], of[keep]
    cuts = np.searchsorted(of, np.arange(len(texts) + 1))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        hashes[a:b].sort()
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1]))[: len(of)]
    hashes, of = hashes[new], of[new]
    return hashes, np.bincount(of, minlength=len(texts))


def signatures(shingles: np.ndarray, counts: np.ndarray, places: int) -> np.ndarray:
    """The SuperMinHash signature (text, place) of each set; the places of an empty set stay empty."""
    out = np.full(len(counts) * places, _EMPTY, np.uint64)
    x, base = shingles, np.repeat(np.arange(len(counts)) * places, counts)
    order = None
    for j in range(places):
        draw = _mixed(x + np.uint64((j + 1) * 0x9E3779B97F4A7C15 % 2**64))
        at = j + ((draw >> np.uint64(33)) % np.uint64(places - j)).astype(np.int64)
        rows = np.arange(len(x))
        place = at if order is None else order[rows, at]
        np.minimum.at(out, base + place, (np.uint64(j) << np.uint64(32)) | (draw & np.uint64(2**32 - 1)))
        unfilled = (out.reshape(-1, places) == _EMPTY).any(axis=1)[base // places]
        if not unfilled.any():
            break
        if order is None:
            # A permutation is only needed for the texts that go on.
            x, base, at = x[unfilled], base[unfilled], at[unfilled]
            order, rows = np.tile(np.arange(places, dtype=np.uint16), (len(x), 1)), np.arange(len(x))
            order[rows, at] = order[:, 0]
        else:
            order[rows, at] = order[:, j]
            if unfilled.mean() < 0.8:
                x, base, order = x[unfilled], base[unfilled], order[unfilled]
    return out.reshape(-1, places)


def _pieces(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in order, in lists of limited total length; a very long text stands alone."""
    piece, size = [], 0
    for text in texts:
        if size and size + len(text) > CHARACTERS_AT_ONCE:
            yield piece
            piece, size = [], 0
        piece.append(text)
        size += len(text)
    yield piece


def _set_ids(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash of each set that doesn't depend on the order of its shingles."""
    total = np.append(np.uint64(0), np.cumsum(_mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64))
    end = np.cumsum(counts)
    return _mixed(total[end] - total[end - counts] + counts.astype(np.uint64)).view(np.int64)


def sketches(width: int):
    """A pandas UDF: ``n_shingles, set_id, bands`` of each text; a band is a hash of its places and number."""

    @F.pandas_udf("n_shingles long, set_id long, bands array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        found = []
        for piece in _pieces(texts):
            shingles, counts = shingle_sets(piece, width)
            signature = signatures(shingles, counts, BANDS * ROWS).reshape(-1, BANDS, ROWS)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), signature.shape[:2])
            for row in range(ROWS):
                bands = _mixed(bands * np.uint64(5) + signature[:, :, row])
            found.append(pd.DataFrame({"n_shingles": counts, "set_id": _set_ids(shingles, counts), "bands": list(bands.view(np.int64))}))
        return pd.concat(found, ignore_index=True)

    return sketch


def full_sets(width: int):
    """A pandas UDF: ``set_id, shingles`` of each text, the latter as packed 64-bit hashes in order."""

    @F.pandas_udf("set_id long, shingles binary")
    def whole(texts: pd.Series) -> pd.DataFrame:
        found = []
        for piece in _pieces(texts):
            shingles, counts = shingle_sets(piece, width)
            sets = [s.tobytes() for s in np.split(shingles, np.cumsum(counts)[:-1])]
            found.append(pd.DataFrame({"set_id": _set_ids(shingles, counts), "shingles": sets}))
        return pd.concat(found, ignore_index=True)

    return whole


class _Home:
    """Sets that others are compared with, indexed by shingle."""

    def __init__(self, labels: list[int], sets: list[np.ndarray]):
        self.labels, self.sizes = np.array(labels), np.array([len(s) for s in sets])
        values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(values, kind="stable")
        self.owner = owner[order]
        self.values, self.first = np.unique(values[order], return_index=True)
        self.many = np.diff(np.append(self.first, len(values)))

    def linked(self, label: int, shingles: np.ndarray, percent: int) -> np.ndarray:
        """Other labels of the sets at least ``percent`` percent similar to ``shingles``."""
        at = np.searchsorted(self.values, shingles)
        at = at[self.values[np.minimum(at, len(self.values) - 1)] == shingles]
        first, many = self.first[at], self.many[at]
        listed = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
        common = np.bincount(self.owner[listed], minlength=len(self.labels))
        near = 100 * common >= percent * (self.sizes + len(shingles) - common)
        return np.unique(self.labels[near & (self.labels != label)])


def _compare(percent: int):
    """A function for ``mapInPandas`` over rows ``group, part, guest, label, shingles`` sorted by the first three."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, labels, sets, home = None, [], [], None
        for frame in frames:
            links: set[tuple[int, int]] = set()
            for group, part, guest, label, packed in frame.itertuples(index=False, name=None):
                if key != (group, part):
                    key, labels, sets, home = (group, part), [], [], None
                shingles = np.frombuffer(packed, np.uint64)
                if not guest:
                    labels.append(label)
                    sets.append(shingles)
                elif sets:
                    home = home or _Home(labels, sets)
                    links |= {(label, int(other)) for other in home.linked(label, shingles, percent)}
            yield pd.DataFrame(list(links), columns=["src", "dst"], dtype=np.int64)

    return compare


def verified_links(homes: DataFrame, guests: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links ``src, dst`` between the labels of similar sets: each group's guests against its homes.

    ``homes`` and ``guests`` have ``group, set_id, label, n_shingles``; ``members`` holds the sets.
    A large group's homes are dealt to several parts, and its guests are copied to each.
    """
    parts = homes.groupBy("group").agg((F.sum("n_shingles") / SHINGLES_PER_TASK + 1).cast("int").alias("_parts"))
    parts = stored(parts, "shingle-group-parts")
    own = F.pmod(F.xxhash64("set_id"), F.col("_parts")).cast("int")
    home = homes.join(parts, "group").select("group", own.alias("part"), F.lit(False).alias("guest"), "label", "set_id")
    every = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    guest = guests.join(parts, "group").select("group", every.alias("part"), F.lit(True).alias("guest"), "label", "set_id")
    rows = home.unionByName(guest).join(members, "set_id").select("group", "part", "guest", "label", "shingles")
    dealt = rows.repartition("group", "part").sortWithinPartitions("group", "part", "guest")
    return dealt.mapInPandas(_compare(percent), "src long, dst long").distinct()


def similar_sets(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """``set_id, component`` of every set that is linked to another.

    ``sets`` has ``set_id, n_shingles, bands`` and ``row_key``, the key of one row of ``docs``
    (``row_key, text``) that has this set.
    """
    banded = sets.select("set_id", "n_shingles", "row_key", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.count(F.lit(1)).alias("_sets")).where("_sets > 1"), "shared-bands")
    banded = stored(banded.join(shared, "band"), "sets-by-band")
    wanted = banded.select("row_key").distinct()
    texts = docs.join(wanted, "row_key", "left_semi").select(full_sets(width)("text").alias("_s"))
    members = stored(texts.select("_s.*"), "shingle-sets")

    # First pass: the largest group of every set, compared with its hubs.
    largest = banded.groupBy("set_id", "n_shingles").agg(F.max(F.struct("_sets", "band")).alias("_home"))
    largest = stored(largest.select("set_id", "n_shingles", F.col("_home.band").alias("group"), F.col("set_id").alias("label")), "largest-groups")
    sampled = largest.groupBy("group", F.pmod(F.xxhash64("set_id", F.lit(1)), F.lit(HUBS)).alias("_hub"))
    hubs = sampled.agg(F.min(F.struct("set_id", "n_shingles", "label")).alias("_s")).select("group", "_s.*")
    first = stored(verified_links(largest, hubs, members, percent), "hub-links")
    labels = connected_components(first).select(F.col("user_id").alias("set_id"), F.col("component_id").alias("label"))

    # Second pass: bands in which different labels meet.
    labelled = banded.select("set_id", "n_shingles", F.col("band").alias("group")).join(labels, "set_id", "left")
    labelled = stored(labelled.withColumn("label", F.coalesce("label", "set_id")), "labelled-bands")
    kinds = labelled.groupBy("group", "label").agg(F.count(F.lit(1)).alias("_n"))
    mixed = kinds.groupBy("group").agg(F.max(F.struct("_n", "label")).alias("_most"), F.count(F.lit(1)).alias("_kinds"))
    mixed = stored(mixed.where("_kinds > 1").select("group", F.col("_most.label").alias("_main")), "mixed-bands")
    met = stored(labelled.join(mixed, "group"), "sets-in-mixed-bands")
    second = stored(verified_links(met, met.where("label != _main"), members, percent), "label-links")
    merged = connected_components(second).select(F.col("user_id").alias("label"), F.col("component_id").alias("_merged"))
    every = sets.select("set_id").join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    return every.join(merged, "label", "left").select("set_id", F.coalesce("_merged", "label").alias("component"))


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` percent or more, directly or through others.

    A document's set holds its distinct runs of ``width`` words. Returns one row per row of
    ``docs``: ``doc_id, n_shingles, component_id``, the last being the smallest id of the group.

    A text with fewer words is one shingle. A null text, or one without words, has an empty
    set and is linked with nothing: its group is its own id. A null id joins groups but names
    one only if it has no other id. An empty table gives an empty result, and other columns
    are ignored. ``percent`` should be 80 or more, as less similar pairs may share no band.
    Equal sets are recognised by a 64-bit hash.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("row_key", F.xxhash64("doc_id", "text"))
    marked = stored(rows.select("doc_id", "row_key", sketches(width)("text").alias("_s")).select("doc_id", "row_key", "_s.*"), "shingle-sketches")
    one = marked.where("n_shingles > 0").groupBy("set_id", "n_shingles")
    sets = one.agg(F.min("row_key").alias("row_key"), F.min("doc_id").alias("_least"), F.first("bands").alias("bands"))
    sets = stored(sets, "distinct-shingle-sets")
    groups = stored(similar_sets(rows, sets, width, percent), "similar-sets")
    named = groups.join(sets.select("set_id", "_least"), "set_id")
    names = stored(named.groupBy("component").agg(F.min("_least").alias("component_id")), "group-names")
    names = stored(groups.join(names, "component").select("set_id", "component_id"), "set-names")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return marked.select("doc_id", "n_shingles", "set_id").join(names, "set_id", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document by two-word shingles, and whether it stays as the group's first."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), width=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
