"""The daily refresh: geotag the log once, then build every mart from that layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators import activity
from geomarts.operators import events as ev
from geomarts.operators.mobility import last_location
from geomarts.plans import common, layer_jobs, social_jobs
from geomarts.plans.user_jobs import build_user_mart
from geomarts.sources.events import narrow_events
from geomarts.sources.layout import checkpointed
from geomarts.sources.sinks import read_snapshot, write_snapshot


def layer_messages(layer: DataFrame) -> DataFrame:
    """Geotagged messages with a sender, one per message id, read from the layer."""
    msgs = layer.where((F.col("event_type") == "message") & F.col("user_id").isNotNull()).select(
        "message_id",
        "user_id",
        F.col("user_id").cast("long").alias("message_from"),
        "event_time",
        "lat",
        "lon",
        "date",
        "zone_id",
        "city",
        "city_timezone",
        "distance_km",
    )
    return ev.dedupe_messages(msgs)


def layer_events(layer: DataFrame) -> DataFrame:
    """Geotagged events of the three kinds from the layer, messages de-duplicated."""
    rows = layer.withColumn(
        "message_from", F.when(F.col("event_type") == "message", F.col("user_id").cast("long"))
    )
    return ev.keep_nearest_copy(rows, (F.col("event_type") == "message") & F.col("message_id").isNotNull())


def refresh_marts(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=None) -> dict[str, DataFrame]:
    """Rebuild the layer and all three marts in one run.

    The log is geotagged once into the date-partitioned layer (only the dates
    present are replaced); the user and zone marts are then built from the
    layer, and the friend recommendations from the layer's messages plus the
    raw channel and contact rows (which may have no coordinates). Each mart
    replaces its snapshot whole. Returns the four tables read back.
    """
    base = out_dir or common.output_path(spark, data_dir, "daily")
    as_of = as_of if as_of is not None else common.logical_run_time(spark, data_dir)
    layer_path = f"{base}/geo_events"
    layer_jobs.write_geo_events(spark, data_dir, layer_path)
    layer = layer_jobs.read_geo_events(spark, layer_path)

    msgs = checkpointed(layer_messages(layer))
    write_snapshot(build_user_mart(msgs), f"{base}/user_mart")
    write_snapshot(activity.zone_mart(layer_events(layer)), f"{base}/zone_mart")

    fields = ("message_from", "message_to", "user", "subscription_channel")
    raw = narrow_events(common.events(spark, data_dir), fields)
    recs = social_jobs.recommend_from(raw, checkpointed(last_location(msgs)))
    write_snapshot(social_jobs.build_friend_recommendations(recs, as_of), f"{base}/friend_recommendation_mart")
    marts = ("user_mart", "zone_mart", "friend_recommendation_mart")
    return {"geo_events": layer_jobs.read_geo_events(spark, layer_path)} | {name: read_snapshot(spark, f"{base}/{name}") for name in marts}


def refresh_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Run the daily refresh and report what each stored table holds.

    One row per table: ``table_name, row_count, user_count`` (distinct users; null for
    the zone mart) and ``zone_count`` (distinct zones; null for the user mart).
    """
    tables = refresh_marts(spark, data_dir, out_dir, as_of)
    users = {"geo_events": ["user_id"], "user_mart": ["user_id"], "friend_recommendation_mart": ["user_left", "user_right"]}
    none = F.lit(None).cast("bigint")
    rows = []
    for name, table in tables.items():
        count = table.agg(F.count(F.lit(1)).alias("row_count"), (F.countDistinct("zone_id") if name != "user_mart" else none).alias("zone_count"))
        ids = [table.select(F.col(c).cast("string").alias("user")) for c in users.get(name, [])]
        people = reduce(DataFrame.unionByName, ids).agg(F.countDistinct("user").alias("user_count")) if ids else spark.range(1).select(none.alias("user_count"))
        rows.append(count.withColumn("_one", F.lit(1)).join(people.withColumn("_one", F.lit(1)), "_one").select(F.lit(name).alias("table_name"), "row_count", "user_count", "zone_count"))
    return reduce(DataFrame.unionByName, rows)
