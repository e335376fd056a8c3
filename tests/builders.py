"""Small hand-made inputs for edge-case tests.

All ids, names, coordinates and times here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from geomarts.sources.events import EVENT_SCHEMA


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def msg(mid, sender, lat, lon, date, time=None, to=None, ts=None, text="hi"):
    """A message row. ``time`` goes to ``datetime``, ``ts`` to ``message_ts``."""
    payload = (mid, sender, to, text, time, ts, None, None, None)
    return (payload, "message", lat, lon, day(date))


def reaction(user, lat, lon, date, time="2024-01-01 00:00:00"):
    return ((None, None, None, None, time, None, str(user) if user is not None else None, None, None), "reaction", lat, lon, day(date))


def subscription(user, channel, lat, lon, date, time="2024-01-01 00:00:00"):
    payload = (None, None, None, None, time, None, None, str(user) if user is not None else None, channel)
    return (payload, "subscription", lat, lon, day(date))


def events(spark: SparkSession, rows, partitions: int = 2) -> DataFrame:
    return spark.createDataFrame(rows, EVENT_SCHEMA).repartition(partitions)


def zones(spark: SparkSession, rows) -> DataFrame:
    """Zone dimension rows: (zone_id, city, lat, lng, timezone)."""
    return spark.createDataFrame(rows, "zone_id int, city string, lat double, lng double, timezone string")


def folder(spark: SparkSession, path: str, zone_rows, rows) -> str:
    """A data folder with these events and the city files of these zones."""
    events(spark, rows, 1).write.parquet(f"{path}/social_events.parquet")
    centres = [(z, city, str(lat).replace(".", ","), str(lng)) for z, city, lat, lng, _ in zone_rows]
    spark.createDataFrame(centres, "id int, city string, lat string, lng string").write.parquet(f"{path}/city_centres.parquet")
    clocks = [(city, zone) for _, city, _, _, zone in zone_rows if zone]
    spark.createDataFrame(clocks, "city string, timezone string").write.parquet(f"{path}/city_time_zones.parquet")
    return path
