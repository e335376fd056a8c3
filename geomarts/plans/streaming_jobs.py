"""Streaming jobs over a data folder: run to the end of the available input and return the result table.

Each job keeps its checkpoint and tables under the session's shared work
folder, so running it again resumes where it stopped: only new files of the
event log are processed and no row is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomarts.operators import mobility
from geomarts.plans import common
from geomarts.plans.layer_jobs import LAYER_COLUMNS, LAYER_SCHEMA
from geomarts.streaming import jobs as sj
from geomarts.streaming.source import event_stream, run_to_end


def _paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    base = common.output_path(spark, data_dir, f"streams/{name}")
    return f"{base}/table", f"{base}/checkpoint"


def streaming_geotag_events(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """City-tag the event log as it arrives into the date-partitioned layer."""
    table, ckpt = _paths(spark, data_dir, "geotag_events")
    stream = event_stream(spark, data_dir, max_files_per_trigger)
    run_to_end(sj.geotag_stream(stream, common.zones(spark, data_dir), table, ckpt))
    return spark.read.schema(LAYER_SCHEMA).parquet(table).select(*LAYER_COLUMNS)


def streaming_contact_edges(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Grow the symmetric contact edge list as direct messages arrive."""
    table, ckpt = _paths(spark, data_dir, "contact_edges")
    run_to_end(sj.contact_edge_stream(event_stream(spark, data_dir, max_files_per_trigger), table, ckpt))
    return spark.read.schema("u1 string, u2 string").parquet(table)


def streaming_message_dedupe(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep one geotagged row per message id as re-sent copies arrive."""
    table, ckpt = _paths(spark, data_dir, "message_dedupe")
    stream = event_stream(spark, data_dir, max_files_per_trigger)
    run_to_end(sj.message_dedupe_stream(stream, common.zones(spark, data_dir), table, ckpt))
    return sj.read_kept_messages(spark, table)


def streaming_last_location(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each user's latest known position among the messages that have arrived.

    The stream geotags messages and keeps one copy of each; positions are taken from
    the kept copies, since a copy from another sender can take a user's last message away.
    """
    table, ckpt = _paths(spark, data_dir, "last_location")
    stream = event_stream(spark, data_dir, max_files_per_trigger)
    run_to_end(sj.message_dedupe_stream(stream, common.zones(spark, data_dir), table, ckpt, require_sender=True))
    return mobility.last_location(sj.read_kept_messages(spark, table))


def streaming_zone_daily_counts(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-day, per-zone activity counts current as events arrive, late ones included."""
    table, ckpt = _paths(spark, data_dir, "zone_daily_counts")
    state = common.output_path(spark, data_dir, "streams/zone_daily_counts/state")
    stream = event_stream(spark, data_dir, max_files_per_trigger)
    run_to_end(sj.zone_daily_count_stream(stream, common.zones(spark, data_dir), table, ckpt, state))
    return sj.read_daily_counts(spark, table)
