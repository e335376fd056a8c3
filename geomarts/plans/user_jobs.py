"""Per-user jobs: current city, stays, home city, itinerary, and the user mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomarts.operators import events as ev
from geomarts.operators import mobility as mob
from geomarts.operators.geotag import nearest_zone
from geomarts.plans import common


def _msgs(spark: SparkSession, data_dir: str, last_date=None) -> DataFrame:
    return ev.geotagged_messages(
        common.events(spark, data_dir, last_date=last_date), common.zones(spark, data_dir), require_sender=True
    )


def _stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return mob.stays(_msgs(spark, data_dir))


def current_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone and time zone of each user's most recent geotagged message."""
    return mob.current_city(_msgs(spark, data_dir))


def last_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local wall-clock time of each user's last message on its city's clock."""
    return mob.last_local_time(_msgs(spark, data_dir))


def last_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's last known position by message time, with its zone."""
    return mob.last_location(_msgs(spark, data_dir))


def segment_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every geotagged message with the number of the stay it belongs to."""
    return mob.segment_stays(_msgs(spark, data_dir))


def stay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stay: city, first and last day, messages and length in days."""
    return _stays(spark, data_dir).select(
        "user_id", "trip_id", "city", "trip_start", "trip_end", "msg_count", "trip_duration_days"
    )


def home_city(spark: SparkSession, data_dir: str, longer_than_days: int = mob.LONG_STAY_DAYS) -> DataFrame:
    """City of the latest stay longer than ``longer_than_days`` for users that have one."""
    return mob.home_city(_stays(spark, data_dir), longer_than_days)


def fallback_home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """City of each user's single stay with the most messages."""
    return mob.fallback_home_city(_stays(spark, data_dir))


def home_city_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home by the written rule: latest long stay, else the longest stay."""
    return mob.home_city_by_duration(_stays(spark, data_dir))


def travel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stays and the ordered list of their cities."""
    return mob.travel_history(_stays(spark, data_dir))


def build_user_mart(msgs: DataFrame, longer_than_days: int = mob.LONG_STAY_DAYS) -> DataFrame:
    """User mart rows from geotagged messages with a sender."""
    return mob.user_profile(msgs, mob.stays(msgs), longer_than_days)


def user_mart(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build the user mart, replace the stored snapshot whole, and return it.

    ``path`` defaults to the session's work folder. The write commits only on
    success, so a rerun after a failed attempt leaves the same table.
    """
    path = path or common.output_path(spark, data_dir, "user_mart")
    return common.publish(spark, _msgs(spark, data_dir), build_user_mart, path)


def default_cutoff(spark: SparkSession, data_dir: str) -> dt.date:
    """Last day of the month before the table's latest partition date: the most
    recent month end whose data is complete."""
    last = common.latest_date(spark, data_dir) or dt.date(1970, 1, 1)
    return last.replace(day=1) - dt.timedelta(days=1)


def user_mart_as_of(spark: SparkSession, data_dir: str, cutoff=None, path: str | None = None) -> DataFrame:
    """Point-in-time user mart from rows whose partition date is on or before ``cutoff``.

    Only partitions up to the cutoff are read. The snapshot is written under
    ``cutoff=<date>``, replacing an earlier run for the same cutoff.
    """
    if cutoff is None:
        cutoff = default_cutoff(spark, data_dir)
    if isinstance(cutoff, str):
        cutoff = dt.date.fromisoformat(cutoff)
    base = path or common.output_path(spark, data_dir, "user_mart_as_of")
    target = f"{base}/cutoff={cutoff.isoformat()}"
    return common.publish(spark, _msgs(spark, data_dir, last_date=cutoff), build_user_mart, target)


def monthly_home_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home city of every user at each month end, up to the table's latest month."""
    ev_all = common.events(spark, data_dir)
    msgs = ev.geotagged_messages(ev_all, common.zones(spark, data_dir), require_sender=True)
    last = ev_all.agg(F.max("date")).first()[0]
    return mob.monthly_home_history(mob.stay_parts(msgs), last)


def home_city_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose home city changed from one month end to the next."""
    return mob.home_city_changes(monthly_home_city_history(spark, data_dir))


def city_transition_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts of moves from one city's stay to the next."""
    return mob.city_transitions(_stays(spark, data_dir))


def city_residents_and_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: residents, users present now, visitors among them, residents away."""
    mart = build_user_mart(_msgs(spark, data_dir)).select("user_id", "home_city", "act_city")
    rows = mart.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("home_city").alias("city"),
                    F.lit(1).alias("resident"),
                    F.lit(0).alias("present"),
                    F.lit(0).alias("visitor"),
                    (F.col("act_city") != F.col("home_city")).cast("int").alias("away"),
                ),
                F.struct(
                    F.col("act_city").alias("city"),
                    F.lit(0).alias("resident"),
                    F.lit(1).alias("present"),
                    (F.col("home_city") != F.col("act_city")).cast("int").alias("visitor"),
                    F.lit(0).alias("away"),
                ),
            )
        )
    ).where(F.col("city").isNotNull())
    return rows.groupBy("city").agg(
        F.sum("resident").cast("bigint").alias("residents"),
        F.sum("present").cast("bigint").alias("present"),
        F.sum(F.coalesce("visitor", F.lit(0))).cast("bigint").alias("visitors"),
        F.sum(F.coalesce("away", F.lit(0))).cast("bigint").alias("away"),
    )


def stay_duration_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: stays, users, mean and longest length, and stays over 27 days."""
    return _stays(spark, data_dir).groupBy("city").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_distinct("user_id").alias("users"),
        F.avg("trip_duration_days").alias("avg_days"),
        F.max("trip_duration_days").alias("max_days"),
        F.count_if(F.col("trip_duration_days") > mob.LONG_STAY_DAYS).alias("long_stays"),
    )


def approx_stay_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of stay length per city.

    ``percentile_approx`` keeps a bounded summary per city (rank error about
    ``1/accuracy`` of the city's stays) and always returns a length that occurs.
    """
    q = F.percentile_approx("trip_duration_days", [0.5, 0.9], accuracy)
    return (
        _stays(spark, data_dir)
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("stays"), q.alias("_q"))
        .select("city", "stays", F.col("_q")[0].cast("int").alias("p50_days"), F.col("_q")[1].cast("int").alias("p90_days"))
    )


def user_zone_dwell_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and zone: distinct active days, messages, first and last day."""
    return _msgs(spark, data_dir).groupBy("user_id", "zone_id").agg(
        F.count_distinct("date").alias("active_days"),
        F.count(F.lit(1)).alias("messages"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def user_daily_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day: messages and the distinct zones they came from."""
    return _msgs(spark, data_dir).groupBy("user_id", "date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("zone_id").alias("zone_count"),
        F.array_sort(F.collect_set("zone_id")).alias("zone_ids"),
    )


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor: messages, reactions, subscriptions (located or not), located
    events, distinct zones visited, first and last day.

    Copies of a message id count once: the located copy nearest its zone
    centre, else an unlocated copy (earliest date). Every other row counts.
    """
    raw = common.events(spark, data_dir)
    rows = raw.where(F.col("event_type").isin(*ev.KINDS)).select(
        "event_type",
        F.col("event.message_id").alias("message_id"),
        ev.actor_text().alias("user_id"),
        "lat",
        "lon",
        "date",
    ).where(F.col("user_id").isNotNull())
    located = rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    unlocated = rows.where(F.col("lat").isNull() | F.col("lon").isNull()).select(
        *rows.columns,
        F.lit(None).cast("int").alias("zone_id"),
        F.lit(None).cast("double").alias("distance_km"),
    )
    tagged = nearest_zone(located, common.zones(spark, data_dir)).select(*rows.columns, "zone_id", "distance_km")
    allrows = tagged.unionByName(unlocated)
    keyed = (F.col("event_type") == "message") & F.col("message_id").isNotNull()
    w = Window.partitionBy("message_id").orderBy(
        F.col("distance_km").asc_nulls_last(), "zone_id", "date", "lat", "lon", "user_id"
    )
    msgs = allrows.where(keyed).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    counted = msgs.unionByName(allrows.where(~keyed))
    kind = F.col("event_type")
    return counted.groupBy("user_id").agg(
        F.count_if(kind == "message").alias("messages"),
        F.count_if(kind == "reaction").alias("reactions"),
        F.count_if(kind == "subscription").alias("subscriptions"),
        F.count_if(F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("located"),
        F.count_distinct("zone_id").alias("zones"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def implausible_moves(spark: SparkSession, data_dir: str, max_speed: float = 1000.0, min_distance: float = 1.0) -> DataFrame:
    """Consecutive messages of a user too far apart for the time between them: spoofed, shared or broken positions."""
    return mob.implausible_moves(_msgs(spark, data_dir), max_speed, min_distance)
