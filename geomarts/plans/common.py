"""Inputs and output locations shared by the jobs."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators.partitioning import spread
from geomarts.sources.cities import read_city_centres, read_city_time_zones, zone_dimension
from geomarts.sources.events import read_social_events
from geomarts.sources.layout import checkpointed, table_path, work_dir
from geomarts.sources.sinks import read_snapshot, write_snapshot

EVENTS = "social_events"
CENTRES = "city_centres"
TIME_ZONES = "city_time_zones"


def events(
    spark: SparkSession, data_dir: str, first_date=None, last_date=None, spread_by: tuple[str, ...] = ("date", "lat", "lon")
) -> DataFrame:
    """The event log of a data folder, optionally limited to a date range.

    A log small enough to be read by fewer tasks than there are cores is
    spread over the cores by a hash of ``spread_by`` (see
    :func:`geomarts.operators.partitioning.spread`); hashing needs no sort to
    stay deterministic when a task is retried, unlike round-robin.
    """
    return spread(read_social_events(spark, table_path(data_dir, EVENTS), first_date, last_date), *spread_by)


def centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city file of a data folder, coordinates parsed."""
    return read_city_centres(spark, table_path(data_dir, CENTRES))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone dimension of a data folder: usable centres with time zones."""
    return zone_dimension(centres(spark, data_dir), read_city_time_zones(spark, table_path(data_dir, TIME_ZONES)))


def latest_date(spark: SparkSession, data_dir: str) -> dt.date | None:
    """The table's latest partition date (one small aggregate over the ``date`` column)."""
    return events(spark, data_dir).agg(F.max("date")).first()[0]


def logical_run_time(spark: SparkSession, data_dir: str) -> dt.datetime:
    """Start (UTC) of the day after the latest partition date: the logical time
    of the daily run that has just processed that date. Reruns over the same
    data get the same instant, so they write the same table."""
    last = latest_date(spark, data_dir) or dt.date(1970, 1, 1)
    nxt = last + dt.timedelta(days=1)
    return dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=dt.timezone.utc)


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job over ``data_dir`` publishes table ``name``: under the session's
    shared work folder, in a folder that is specific to the input data folder."""
    base = data_dir.rstrip("/")
    slug = base.rsplit("/", 1)[-1] + "-" + hashlib.sha1(base.encode()).hexdigest()[:8]
    return f"{work_dir(spark)}/geomarts/{slug}/{name}"


def publish(spark: SparkSession, shared: DataFrame, build: Callable[[DataFrame], DataFrame], path: str) -> DataFrame:
    """Build a table from ``shared``, publish it as a snapshot and return it read back.

    ``shared`` (for example the geotagged messages) feeds several branches of the plan.
    It is written to shared storage first, so the scan and the geotagging run once and a
    lost executor repeats neither.
    """
    write_snapshot(build(checkpointed(shared)), path)
    return read_snapshot(spark, path)
