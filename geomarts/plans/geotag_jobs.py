"""Inputs and geotagging: reading the sources, zone assignment, de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators import events as ev
from geomarts.operators import quality
from geomarts.operators.geotag import nearest_two_zones, nearest_zone as tag_nearest
from geomarts.operators.last_known import with_last_positions
from geomarts.plans import common
from geomarts.sources.events import flatten_events

TAGGED_COLUMNS = [
    "message_id", "user_id", "event_time", "lat", "lon", "date", "zone_id", "city", "city_timezone", "distance_km",
]


def read_city_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city file with numeric centres and a ``usable`` flag."""
    return common.centres(spark, data_dir)


def zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable zones with numeric centres and exact-name time zones."""
    return common.zones(spark, data_dir)


def read_social_events(spark: SparkSession, data_dir: str, first_date=None, last_date=None) -> DataFrame:
    """The event log flattened into typed columns, optionally for a date range."""
    return flatten_events(common.events(spark, data_dir, first_date, last_date))


def event_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's chosen time text and its parse as a UTC timestamp."""
    return quality.event_times(common.events(spark, data_dir))


def message_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located messages, payload flattened, with a text user id."""
    return ev.message_events(common.events(spark, data_dir))


def reaction_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located reactions with the reacting user."""
    return ev.reaction_events(common.events(spark, data_dir))


def subscription_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located subscriptions with subscriber and channel."""
    return ev.subscription_events(common.events(spark, data_dir))


def nearest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located message with its nearest zone, time zone and distance; copies kept."""
    pts = ev.message_points(common.events(spark, data_dir))
    return tag_nearest(pts, common.zones(spark, data_dir)).select(*TAGGED_COLUMNS)


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One geotagged row per message id (nearest its centre); NULL ids all kept."""
    msgs = ev.geotagged_messages(common.events(spark, data_dir), common.zones(spark, data_dir), require_sender=False)
    return msgs.select(*TAGGED_COLUMNS)


def zone_runner_up_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest and second-nearest zone of each located message, and the margin between them."""
    pts = common.events(spark, data_dir).where(
        (F.col("event_type") == "message") & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).select(F.col("event.message_id").alias("message_id"), "lat", "lon")
    return nearest_two_zones(pts, common.zones(spark, data_dir))


def zone_assignment_quality(spark: SparkSession, data_dir: str, far_km: float = 50.0) -> DataFrame:
    """Per zone: located events absorbed, mean and largest distance, and events beyond ``far_km``."""
    tagged = tag_nearest(ev.located_events(common.events(spark, data_dir)), common.zones(spark, data_dir))
    return tagged.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("distance_km").alias("avg_km"),
        F.max("distance_km").alias("max_km"),
        F.count_if(F.col("distance_km") > F.lit(far_km)).alias("far_events"),
    )


def unlocated_event_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events without coordinates at their user's last known position."""
    raw = common.events(spark, data_dir)
    messages = ev.geotagged_messages(raw, common.zones(spark, data_dir), require_sender=False)
    return with_last_positions(ev.unlocated_events(raw), messages)
