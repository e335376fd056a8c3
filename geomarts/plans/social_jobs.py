"""Social jobs: channels, contacts, nearby users and friend recommendations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomarts.operators import channels
from geomarts.operators import events as ev
from geomarts.operators import mobility as mob
from geomarts.operators import social as soc
from geomarts.plans import common
from geomarts.sources.events import narrow_events
from geomarts.sources.layout import checkpointed, stored

MART_COLUMNS = ["user_left", "user_right", "processed_dttm", "zone_id", "local_time"]


def last_locations(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Each user's last position, written once to the checkpoint directory.

    Both sides of the radius self-join read it, so the log is scanned and
    geotagged once; one row per user is far smaller than the log, and the
    reliable checkpoint also cuts the lineage a lost executor would replay.
    """
    return checkpointed(mob.last_location(ev.geotagged_messages(raw, zones, require_sender=True)))


def _locations(spark: SparkSession, data_dir: str, raw: DataFrame | None = None) -> DataFrame:
    raw = raw if raw is not None else common.events(spark, data_dir)
    return last_locations(raw, common.zones(spark, data_dir))


def user_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct channels of each subscriber, from every subscription row."""
    return soc.user_channels(common.events(spark, data_dir))


def contact_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetric edge list of users who exchanged a direct message."""
    return soc.contact_edges(common.events(spark, data_dir))


def contact_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: distinct direct-message partners, messages sent and received."""
    return soc.contact_degree(common.events(spark, data_dir))


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of the direct-message graph, labelled by their smallest id."""
    dm = soc.direct_messages(common.events(spark, data_dir)).select(
        F.col("event.message_from").alias("src"), F.col("event.message_to").alias("dst")
    )
    return soc.connected_components(dm)


def nearby_pairs(spark: SparkSession, data_dir: str, radius_km: float = 1.0) -> DataFrame:
    """Users whose last positions are in one zone and within ``radius_km``."""
    return soc.nearby_pairs(_locations(spark, data_dir), radius_km)


def shared_channel_pairs(spark: SparkSession, data_dir: str, radius_km: float = 1.0) -> DataFrame:
    """Nearby pairs that share a channel, with the number shared."""
    raw = common.events(spark, data_dir)
    pairs = soc.recommendation_candidates(_locations(spark, data_dir, raw), checkpointed(soc.user_channels(raw)), radius_km)
    return pairs.select("user_left", "user_right", "zone_id", "shared_channels")


def recommend(raw: DataFrame, zones: DataFrame, radius_km: float = 1.0, same_zone: bool = True) -> DataFrame:
    """Nearby pairs sharing a channel that never exchanged a direct message, from raw events."""
    return recommend_from(raw, last_locations(raw, zones), radius_km, same_zone)


def recommend_from(raw: DataFrame, locations: DataFrame, radius_km: float = 1.0, same_zone: bool = True) -> DataFrame:
    """As :func:`recommend`, from users' last locations already computed."""
    pairs = soc.recommendation_candidates(locations, checkpointed(soc.user_channels(raw)), radius_km, same_zone)
    return soc.exclude_contacts(pairs, soc.nearby_contacts(soc.contact_edges(raw), locations, radius_km))


def recommended_pairs(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0, same_zone: bool = True
) -> DataFrame:
    """Nearby pairs sharing a channel that never exchanged a direct message."""
    return recommend(common.events(spark, data_dir), common.zones(spark, data_dir), radius_km, same_zone)


def uncontacted_nearby_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommendations before time stamping, with the zone's time zone."""
    return recommended_pairs(spark, data_dir).select("user_left", "user_right", "zone_id", "city_timezone")


def build_friend_recommendations(pairs: DataFrame, as_of) -> DataFrame:
    """Stamp recommended pairs with the run's instant and its local time."""
    return soc.stamp_processing_time(pairs, as_of).select(*MART_COLUMNS)


def friend_recommendation_mart(
    spark: SparkSession, data_dir: str, as_of=None, path: str | None = None
) -> DataFrame:
    """Build the friend recommendation mart, replace the stored snapshot whole, return it.

    ``as_of`` defaults to the logical time of the run that has processed the
    table's latest date, so a rerun over the same data writes the same table.
    """
    as_of = as_of if as_of is not None else common.logical_run_time(spark, data_dir)
    path = path or common.output_path(spark, data_dir, "friend_recommendation_mart")
    zones = common.zones(spark, data_dir)

    def build(raw: DataFrame) -> DataFrame:
        return build_friend_recommendations(recommend(raw, zones), as_of)

    fields = ("message_id", "message_from", "message_to", "datetime", "message_ts", "user", "subscription_channel")
    narrow = narrow_events(common.events(spark, data_dir), fields)
    return common.publish(spark, narrow, build, path)


def friend_recommendations_cross_zone(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Recommendations without the same-zone rule; the zone is the left user's."""
    as_of = as_of if as_of is not None else common.logical_run_time(spark, data_dir)
    return build_friend_recommendations(recommended_pairs(spark, data_dir, same_zone=False), as_of)


def _both_sides(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.inline(
            F.array(
                F.struct(F.col("user_left").alias("user_id"), F.col("user_right").alias("partner_id"), "zone_id", "distance_km"),
                F.struct(F.col("user_right").alias("user_id"), F.col("user_left").alias("partner_id"), "zone_id", "distance_km"),
            )
        )
    )


def recommendations_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many recommendations each user receives, and their zone."""
    return _both_sides(recommended_pairs(spark, data_dir)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("recommendations"), F.min("zone_id").alias("zone_id")
    )


def recommendations_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: recommended pairs and distinct users in them."""
    users = _both_sides(recommended_pairs(spark, data_dir)).groupBy("zone_id", "user_id").agg(F.count(F.lit(1)).alias("partners"))
    return users.groupBy("zone_id").agg((F.sum("partners") / 2).cast("bigint").alias("pairs"), F.count(F.lit(1)).alias("users"))


def nearest_recommendations_per_user(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each user's ``k`` closest recommended partners, nearest first.

    A ``row_number() <= k`` filter, which Spark plans as a top-k per partition
    before the shuffle by user and again after it.
    """
    w = Window.partitionBy("user_id").orderBy("distance_km", "partner_id")
    return (
        _both_sides(recommended_pairs(spark, data_dir))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("user_id", "rank", "partner_id", "distance_km")
    )


def friend_recommendation_backtest(spark: SparkSession, data_dir: str, horizon_days: int = 180) -> DataFrame:
    """How many pairs recommended ``horizon_days`` before the log's end have written to each other since."""
    last = common.latest_date(spark, data_dir)
    cutoff = (last or dt.date(1970, 1, 1)) - dt.timedelta(days=horizon_days)
    return backtest(common.events(spark, data_dir), common.zones(spark, data_dir), cutoff)


def backtest(raw: DataFrame, zones: DataFrame, cutoff: dt.date, radius_km: float = 1.0) -> DataFrame:
    """Compare recommendations as of ``cutoff`` with what followed, per zone.

    Candidates are pairs nearby at the cutoff without a direct message until then; those
    sharing a channel would have been recommended. Only rows up to the cutoff decide this.
    Columns: ``zone_id, recommended, recommended_contacted, others, others_contacted``, where
    contacted pairs exchanged a direct message after the cutoff.
    """
    past, later = raw.where(F.col("date") <= F.lit(cutoff)), raw.where(F.col("date") > F.lit(cutoff))
    locations = last_locations(past, zones)
    users = stored(locations.join(soc.user_channels(past).select("user_id", "channels"), "user_id", "left"))
    near = soc.with_shared_channels(soc.nearby_pairs(users, radius_km, carry=["channels"]))
    candidates = soc.exclude_contacts(near, soc.nearby_contacts(soc.contact_edges(past), locations, radius_km))
    wrote = soc.nearby_contacts(soc.contact_edges(later), locations, radius_km).select(F.col("u1").alias("user_left"), F.col("u2").alias("user_right"), F.lit(True).alias("_wrote"))
    known = candidates.join(wrote, ["user_left", "user_right"], "left")
    shared, contacted = F.col("shared_channels") > 0, F.col("_wrote").isNotNull()
    return known.groupBy("zone_id").agg(
        F.count_if(shared).alias("recommended"),
        F.count_if(shared & contacted).alias("recommended_contacted"),
        F.count_if(~shared).alias("others"),
        F.count_if(~shared & contacted).alias("others_contacted"),
    )


def channel_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each user's ``k`` channels most subscribed among their contacts and not yet their own."""
    return soc.channel_recommendations(common.events(spark, data_dir), k)


def similar_channels(spark: SparkSession, data_dir: str, min_similarity: float = 0.2) -> DataFrame:
    """Pairs of channels with largely the same subscribers, to merge or to promote one in the other."""
    return channels.similar_channels(common.events(spark, data_dir), min_similarity)
