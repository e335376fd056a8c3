"""Channels with largely the same subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.sources.layout import stored


def similar_channels(events: DataFrame, min_similarity: float = 0.2, many_channels: int = 1000) -> DataFrame:
    """Pairs of channels whose common subscribers are at least ``min_similarity`` of all theirs.

    Columns: ``channel_left, channel_right`` (the lower number first), ``subscribers_left,
    subscribers_right, common_subscribers, similarity``.

    Common subscribers are counted along the channels of each user. A user of more than
    ``many_channels`` would give very many pairs, so such users only add to pairs that others
    give, or that can do without others: those of channels in which they alone are a share
    of ``min_similarity`` or more.
    """
    subscribed = events.where("event_type = 'subscription' AND event.user IS NOT NULL AND event.subscription_channel IS NOT NULL")
    rows = stored(subscribed.select(F.col("event.subscription_channel").alias("channel"), F.col("event.user").alias("user")).distinct())
    busy = rows.groupBy("user").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > many_channels).select("user", F.lit(True).alias("busy"))
    rows = rows.join(busy, "user", "left")
    of_busy = F.coalesce(F.collect_list(F.when(F.col("busy"), F.col("user"))), F.array())
    sizes = stored(rows.groupBy("channel").agg(F.count(F.lit(1)).alias("n"), of_busy.alias("busy_users")))
    rows = stored(rows.join(sizes.select("channel", "n"), "channel"))
    # Channels whose sizes differ too much can't be similar; a little is left for rounding.
    least = min_similarity * (1 - 1e-9)

    def pairs(some: DataFrame) -> DataFrame:
        """Pairs of channels with the number of users of ``some`` that they share."""
        left = some.select("user", F.col("channel").alias("a"), F.col("n").alias("_n1"))
        right = some.select("user", F.col("channel").alias("b"), F.col("n").alias("_n2"))
        alike = left.join(right, "user").where("a < b").where(F.least("_n1", "_n2") >= least * F.greatest("_n1", "_n2"))
        return alike.groupBy("a", "b").agg(F.count(F.lit(1)).alias("_common"))

    led = sizes.where(F.size("busy_users") >= min_similarity * F.col("n")).select("channel")
    only_busy = pairs(rows.where("busy").join(led, "channel", "left_semi")).withColumn("_common", F.lit(0).cast("long"))
    found = pairs(rows.where("busy IS NULL")).unionByName(only_busy).groupBy("a", "b").agg(F.sum("_common").alias("_common"))

    # The lists of busy users are long, so only pairs that they can make similar get them.
    count = lambda name, side: sizes.select(F.col("channel").alias(name), F.col("n").alias(f"_n{side}"), F.size("busy_users").alias(f"_size{side}"))
    users = lambda name, side: sizes.select(F.col("channel").alias(name), F.col("busy_users").alias(f"_busy{side}"))
    most = F.col("_common") + F.least("_size1", "_size2")
    found = found.join(count("a", 1), "a").join(count("b", 2), "b").where(most >= least * (F.col("_n1") + F.col("_n2") - most))
    common = F.col("_common") + F.size(F.array_intersect("_busy1", "_busy2"))
    similarity = F.col("common_subscribers") / (F.col("_n1") + F.col("_n2") - F.col("common_subscribers"))
    known = stored(found).join(users("a", 1), "a").join(users("b", 2), "b").withColumn("common_subscribers", common).withColumn("similarity", similarity)
    return known.where(F.col("similarity") >= min_similarity).select(
        F.col("a").alias("channel_left"), F.col("b").alias("channel_right"),
        F.col("_n1").alias("subscribers_left"), F.col("_n2").alias("subscribers_right"), "common_subscribers", "similarity",
    )
