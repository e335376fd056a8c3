"""Per-zone jobs: weekly, monthly and daily activity, and the zone mart."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomarts.operators import activity as act
from geomarts.operators import events as ev
from geomarts.operators import reach
from geomarts.operators.geotag import nearest_zone
from geomarts.plans import common
from geomarts.sources.events import in_date_range
from geomarts.sources.parts import read_parts, write_parts


def _geo(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.geotagged_events(common.events(spark, data_dir), common.zones(spark, data_dir))


def _msgs(spark: SparkSession, data_dir: str, require_sender: bool = False) -> DataFrame:
    return ev.geotagged_messages(common.events(spark, data_dir), common.zones(spark, data_dir), require_sender)


def weekly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, reactions and subscriptions per week label and zone."""
    return act.weekly_event_counts(_geo(spark, data_dir))


def monthly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, reactions and subscriptions per month and zone."""
    return act.monthly_event_counts(_geo(spark, data_dir))


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct senders per week label and zone."""
    return act.active_users(_msgs(spark, data_dir), "week", "week_user")


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct senders per month and zone."""
    return act.active_users(_msgs(spark, data_dir), "month", "month_user")


def approx_weekly_active_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct senders per week label and zone."""
    return act.active_users(_msgs(spark, data_dir), "week", "approx_week_user", approx_rsd=rsd)


def approx_monthly_active_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct senders per month and zone."""
    return act.active_users(_msgs(spark, data_dir), "month", "approx_month_user", approx_rsd=rsd)


def week_to_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single month of each week label, shared by all zones."""
    return act.week_to_month(_msgs(spark, data_dir))


def build_zone_mart(geo: DataFrame, week_year: str = "calendar", include_silent: bool = False) -> DataFrame:
    """Zone mart rows from geotagged events."""
    return act.zone_mart(geo, week_year, include_silent)


def zone_mart(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build the zone mart, replace the stored snapshot whole, and return it."""
    path = path or common.output_path(spark, data_dir, "zone_mart")
    return common.publish(spark, _geo(spark, data_dir), build_zone_mart, path)


def zone_mart_iso_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone mart with weeks labelled by ISO week-year."""
    return build_zone_mart(_geo(spark, data_dir), week_year="iso")


def zone_mart_with_silent_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone mart that also reports week-zones with events but no message."""
    return build_zone_mart(_geo(spark, data_dir), include_silent=True)


def zone_weekly_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and zone, users whose first geotagged message is there."""
    return act.first_message_zones(_msgs(spark, data_dir, require_sender=True))


def zone_rolling_active_users(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Distinct senders per zone over the ``days`` days ending on each active date."""
    return act.rolling_active_users(_msgs(spark, data_dir, require_sender=True), days)


def zone_daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition date and zone: events of each kind and distinct senders."""
    return act.zone_daily_counts(_geo(spark, data_dir))


def zone_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time totals per zone: events of each kind, distinct actors, first and last day."""
    return act.zone_totals(_geo(spark, data_dir))


def timezone_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct senders and messages per partition date and time zone (NULL is a group)."""
    return (
        _msgs(spark, data_dir, require_sender=True)
        .groupBy("date", F.col("city_timezone").alias("timezone"))
        .agg(F.count_distinct("message_from").alias("senders"), F.count(F.lit(1)).alias("messages"))
    )


def zone_local_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and senders per zone by hour of day on the zone's own clock."""
    msgs = _msgs(spark, data_dir).where(F.col("city_timezone").isNotNull() & F.col("event_time").isNotNull())
    local = F.convert_timezone(F.lit("UTC"), F.col("city_timezone"), F.col("event_time"))
    return msgs.groupBy("zone_id", F.hour(local).alias("local_hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("message_from").alias("senders")
    )


def channel_zone_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located subscriptions and distinct subscribers per channel and zone."""
    return _channel_zone(spark, data_dir).groupBy("subscription_channel", "zone_id").agg(
        F.count(F.lit(1)).alias("subscriptions"), F.count_distinct("user_id").alias("subscribers")
    )


def _channel_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    subs = ev.located_events(common.events(spark, data_dir), kinds=("subscription",)).where(
        F.col("subscription_channel").isNotNull()
    )
    return nearest_zone(subs, common.zones(spark, data_dir))


def top_channels_per_zone(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` channels with most distinct located subscribers in each zone.

    Ranking is a ``row_number() <= k`` filter, planned as a per-partition top-k
    before the shuffle by zone, so a large zone sends only k rows per task.
    """
    per = _channel_zone(spark, data_dir).groupBy("zone_id", "subscription_channel").agg(
        F.count_distinct("user_id").alias("subscribers")
    ).where(F.col("subscribers") > 0)
    w = Window.partitionBy("zone_id").orderBy(F.col("subscribers").desc(), F.col("subscription_channel").asc())
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "zone_id", "rank", "subscription_channel", "subscribers"
    )



def zone_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by zone and month of their first message, and how many are active in each later month."""
    last = common.latest_date(spark, data_dir)
    return act.retention_cohorts(_msgs(spark, data_dir, require_sender=True), f"{last:%Y-%m}" if last else "0001-01")


def write_reach_sketches(spark: SparkSession, data_dir: str, path: str, first_date=None, last_date=None) -> None:
    """Summarise the senders of each zone and day of the log, or of a range of dates only.

    Each date is a part of the stored table, so a new or corrected day replaces its own
    summaries and no others.
    """
    raw = common.events(spark, data_dir, first_date, last_date)
    sketches = reach.daily_sketches(nearest_zone(ev.message_points(raw, require_sender=True), common.zones(spark, data_dir)))
    stored = in_date_range(read_parts(spark, path, reach.SKETCH_SCHEMA, "date"), first_date, last_date)
    write_parts(sketches, raw.select("date").union(stored.select("date")), path, "date", time.time_ns())


def zone_reach_sketches(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Distinct senders per zone over every span of months, from the stored daily summaries alone."""
    path = path or common.output_path(spark, data_dir, "zone_reach")
    write_reach_sketches(spark, data_dir, path)
    return reach.monthly_reach(read_parts(spark, path, reach.SKETCH_SCHEMA, "date"))
