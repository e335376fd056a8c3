"""Mixing sources to target weights by Sainte-Lague apportionment.

A mix is made of blocks of equally many words. Each source's target sets how many
blocks it gets: one by one they go to the source with the highest quotient
``target / (2 * blocks so far + 1)``, which gives every shard of the mix a whole
number of blocks from each source. The documents of a source are laid end to end
in a seeded order, over again where the mix repeats them, and its blocks are cut
from that sequence.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomarts.llm.common import read_table, stored, words

#: log2 of the hash ranges into which a source is cut to sum up its words in the seeded order.
RANGE_BITS = 12

_BEFORE = (Window.unboundedPreceding, -1)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """How many words each source should give: ``source, source_size, target``.

    ``sizes`` has ``source, source_size``. The weights go to the sources in code
    point order (null last), repeating. Targets sum to ``share`` times all words, in
    proportion to the weights, but none exceeds ``most`` times its source: what such
    a source can't take is shared among the others by weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    nth = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1
    weighed = (
        sizes.withColumn("_weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), nth.cast("int")))
        .withColumn("_room", F.lit(float(most)) * F.col("source_size"))
        .withColumn("_total", F.lit(float(share)) * F.sum("source_size").over(Window.partitionBy()))
    )
    # Sources fill up in the order of room per weight. The first that stays open when all before it
    # are full fixes the level: the words for each unit of weight.
    filling = Window.orderBy(F.col("_room") / F.col("_weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("_room").over(filling.rowsBetween(*_BEFORE)), F.lit(0.0))
    rest = F.sum("_weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighed.withColumn("_level", (F.col("_total") - full) / rest)
    still_open = F.when(F.col("_level") * F.col("_weight") <= F.col("_room"), F.col("_level"))
    return levels.withColumn("_level", F.max(still_open).over(Window.partitionBy())).select(
        "source", "source_size", F.least("_room", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_room"))).alias("target")
    )


def block_quotas(targets: DataFrame, block_words: int, n_shards: int) -> DataFrame:
    """The blocks that each shard takes from each source: ``source, shard, blocks``.

    ``targets`` has ``source, target``. Shards are filled one after the other, so the
    first s shards together always hold the apportionment of their blocks.

    Seats up to a safely large divisor are granted at once by rounding; only the last
    few quotients, at most about three for each source, are ranked.
    """
    whole, by_shard = Window.partitionBy(), Window.partitionBy("shard")
    seats = (
        targets.withColumn("_sum", F.sum("target").over(whole))
        .withColumn("_sources", F.count(F.lit(1)).over(whole))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
        .withColumn("_blocks", F.floor(F.round(F.col("_sum") / block_words) * (F.col("shard") + 1) / n_shards))
    )
    part = F.when(F.col("_sum") > 0, F.col("target") / F.col("_sum")).otherwise(0.0)
    seats = seats.withColumn(
        "_sure", F.floor(part * F.greatest(F.col("_blocks") - F.col("_sources") / 2, F.lit(0)) + 0.5)
    ).withColumn("_most", F.floor(part * (F.col("_blocks") + F.col("_sources") / 2) + 0.5) + 1)
    left = seats.withColumn("_left", F.col("_blocks") - F.sum("_sure").over(by_shard))
    quotient = F.col("target") / (2 * F.col("_seat") + 1)
    ranked = left.withColumn("_seat", F.explode(F.sequence("_sure", "_most"))).withColumn(
        "_rank", F.row_number().over(by_shard.orderBy(quotient.desc(), F.col("source").asc_nulls_last(), "_seat"))
    )
    won = F.sum(F.when((F.col("_rank") <= F.col("_left")) & (F.col("target") > 0), 1).otherwise(0))
    upto = ranked.groupBy("source", "shard", "_sure").agg((F.col("_sure") + won).alias("_upto"))
    earlier = F.lag("_upto", 1, 0).over(Window.partitionBy("source").orderBy("shard"))
    return upto.select("source", "shard", (F.col("_upto") - earlier).cast("long").alias("blocks"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 128,
    n_shards: int = 8,
    seed: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per row of ``docs``: ``doc_id, size`` (its words), ``source,
    source_size, target`` (its source's words and target), ``taken`` (words taken,
    repeats counted, at most ``most`` times the size) and ``shard`` (where its first
    taken word goes; null if none). A document on the edge of a source's last block
    is taken in part, so a source misses its target by half a block or so.

    A null text has no words, a null source is a source of its own, repeated rows
    count each, and an empty table gives an empty result. The order depends only on
    the seed, the id and the size of a document, so reruns agree.
    """
    sized = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            F.size(words(F.col(text_col))).cast("long").alias("size"),
        ),
        "sizes",
    )
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))
    placed = (
        sized.withColumn("_key", key)
        .withColumn("_hash", F.xxhash64(F.lit(seed), "doc_id", "size"))
        .withColumn("_range", F.shiftrightunsigned("_hash", 64 - RANGE_BITS))
    )
    ranges = placed.groupBy("_key", "_range").agg(F.first("source").alias("source"), F.sum("size").alias("_words"))

    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    quotas = block_quotas(targets, block_words, n_shards)
    of_source = quotas.groupBy(F.col("source").alias("_source")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("shard", "blocks"))), lambda x: x["blocks"]).alias("_blocks")
    )
    sources = (
        targets.join(of_source, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_all", F.aggregate("_blocks", F.lit(0).cast("long"), lambda a, b: a + b))
        .withColumn("_given", F.least(F.col("_all") * block_words, F.floor(most * F.col("source_size"))))
        .select(key.alias("_key"), "source_size", "target", "_blocks", "_given")
    )
    starts = ranges.join(sources, "_key").select(
        "_key", "_range", "source_size", "target", "_blocks", "_given",
        F.coalesce(F.sum("_words").over(Window.partitionBy("_key").orderBy("_range").rowsBetween(*_BEFORE)), F.lit(0)).alias("_start"),
    )

    within = Window.partitionBy("_key", "_range").orderBy("_hash", "doc_id", "size").rowsBetween(*_BEFORE)
    at = placed.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(starts, ["_key", "_range"])
    at = at.withColumn("_at", F.col("_start") + F.col("_before"))
    in_pass = [
        F.greatest(F.lit(0), F.least(F.col("size"), F.col("_given") - F.col("_at") - n * F.col("source_size")))
        for n in range(math.ceil(most))
    ]
    taken = sum(in_pass[1:], in_pass[0]).cast("long")
    upto = F.transform("_blocks", lambda _, i: F.aggregate(F.slice("_blocks", 1, i + 1), F.lit(0).cast("long"), lambda a, b: a + b))
    shard = F.size(F.filter(upto, lambda x: x <= F.floor(F.col("_at") / block_words)))
    return at.withColumn("taken", taken).select(
        "doc_id", "size", "source", "source_size", "target", "taken", F.when(F.col("taken") > 0, F.least(shard, F.lit(n_shards - 1))).alias("shard")
    )


def keep_mixed(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that the mix takes, each as often as it is taken, with the columns of ``docs``.

    A document taken in part counts as a whole if at least half of it is taken. One
    without words has nothing to weigh and stays as it is. A row whose id is repeated
    is copied as often as the first of its rows.
    """
    mixed = mix_sources(docs, id_col=id_col, **options)
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size")).cast("int")).otherwise(1)
    wanted = mixed.groupBy(F.col("doc_id").alias("_id")).agg(F.max(copies).alias("_copies")).where("_copies > 0")
    return (
        docs.join(wanted, F.col(id_col).eqNullSafe(F.col("_id")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*(docs[c] for c in docs.columns))
    )


def weighted_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of each document.

    Sources weigh 5, 2 and 1 in turn, and none is repeated more than twice.
    """
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shard"
    )
