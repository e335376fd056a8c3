"""The daily city-tagged event layer (ODS) and its per-date rebuild."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession

from geomarts.operators import events as ev
from geomarts.operators.geotag import nearest_zone
from geomarts.plans import common
from geomarts.sources.events import in_date_range
from geomarts.sources.parts import read_parts, write_parts

LAYER_COLUMNS = [
    "event_type", "message_id", "user_id", "message_to", "subscription_channel", "event_time",
    "lat", "lon", "zone_id", "city", "city_timezone", "date",
]
LAYER_SCHEMA = (
    "event_type string, message_id bigint, user_id string, message_to bigint, subscription_channel bigint, event_time timestamp_ntz, "
    "lat double, lon double, zone_id int, city string, city_timezone string, date date, distance_km double"
)


def build_geo_events(events: DataFrame, zones: DataFrame, with_distance: bool = False) -> DataFrame:
    """Every located message, reaction and subscription with its zone, actor and UTC time.

    Copies stay: the layer is a faithful, enriched copy of the log, and the
    marts de-duplicate what they count. ``with_distance`` also keeps
    ``distance_km``, which the marts need to pick a message's nearest copy.
    """
    cols = LAYER_COLUMNS + (["distance_km"] if with_distance else [])
    return nearest_zone(ev.located_events(events), zones).select(*cols)


def write_geo_events(spark: SparkSession, data_dir: str, path: str, first_date=None, last_date=None) -> None:
    """Geotag the log (optionally a date range) and replace the dates of that range.

    Dates are the parts of the layer: readers see the old ones until all new ones are
    complete. A stored date that no longer has a located event is emptied.
    """
    raw = common.events(spark, data_dir, first_date, last_date, spread_by=("date",))
    layer = build_geo_events(raw, common.zones(spark, data_dir), with_distance=True)
    stored = read_geo_events(spark, path, first_date, last_date)
    dates = raw.select("date").unionByName(stored.select("date")).distinct()
    write_parts(layer, dates, path, "date", time.time_ns())


def read_geo_events(spark: SparkSession, path: str, first_date=None, last_date=None) -> DataFrame:
    """The layer at ``path``, with ``distance_km``; empty if it was never written."""
    return in_date_range(read_parts(spark, path, LAYER_SCHEMA, "date"), first_date, last_date)


def geo_events_layer(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build the city-tagged layer for every date of the log and return it."""
    path = path or common.output_path(spark, data_dir, "geo_events")
    write_geo_events(spark, data_dir, path)
    return read_geo_events(spark, path).select(*LAYER_COLUMNS)


def rerun_date(spark: SparkSession, data_dir: str, path: str, day) -> DataFrame:
    """Rebuild date ``day`` of the layer from that partition of the log only.

    Every other date keeps its files. Running it again gives the same rows.
    """
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    write_geo_events(spark, data_dir, path, first_date=day, last_date=day)
    return read_geo_events(spark, path, day, day).select(*LAYER_COLUMNS)


def geo_events_date_rerun(spark: SparkSession, data_dir: str, day=None, path: str | None = None) -> DataFrame:
    """Rebuild one date of the layer after late rows (default: the latest date).

    An empty or missing layer is built first, so the rerun acts on a complete layer.
    """
    path = path or common.output_path(spark, data_dir, "geo_events")
    day = day or common.latest_date(spark, data_dir)
    if read_geo_events(spark, path).isEmpty():
        write_geo_events(spark, data_dir, path)
    return rerun_date(spark, data_dir, path, day)
