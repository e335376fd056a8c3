"""Incremental maintenance of the user and zone marts, batch by batch.

Input arrives as successive batches of partition dates (a batch may also carry
late rows for earlier dates). Each batch is geotagged once and stored under its
batch id, so a rerun replaces exactly what it stored before. Only the mart rows that
the batch can change are recomputed, from the stored history of the affected users,
weeks and months. A stop at any point leaves the marts as they were, and a rerun of
the batch completes it.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.functions.periods import month_label, week_label
from geomarts.operators import activity, events as ev
from geomarts.operators.geotag import nearest_zone
from geomarts.plans import common
from geomarts.plans.user_jobs import build_user_mart
from geomarts.sources.layout import stored
from geomarts.sources.parts import read_parts, write_parts

USER_MART_COLUMNS = ["user_id", "act_city", "act_timezone", "home_city", "travel_count", "travel_array", "local_time"]
ZONE_MART_COLUMNS = [
    "week", "zone_id", "week_message", "week_reaction", "week_subscription", "week_user", "month",
    "month_message", "month_reaction", "month_subscription", "month_user",
]
USER_MART_SCHEMA = (
    "user_id string, act_city string, act_timezone string, home_city string, travel_count bigint, "
    "travel_array array<string>, local_time timestamp_ntz, bucket bigint"
)
ZONE_MART_SCHEMA = (
    "week string, zone_id int, week_message bigint, week_reaction bigint, week_subscription bigint, week_user bigint, "
    "month string, month_message bigint, month_reaction bigint, month_subscription bigint, month_user bigint"
)


def _store(tagged: DataFrame, path: str, batch_id, history_batches: list | None) -> tuple[DataFrame, DataFrame]:
    """Store a batch's geotagged rows; what the batch held before, and the history with the new rows.

    ``history_batches`` limits the history to those batch ids (the batches of the
    current plan, so stored batches of another batching are never mixed in).
    """
    spark = tagged.sparkSession
    rows = tagged.withColumn("batch", F.lit(str(batch_id)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    version = time.time_ns()
    write_parts(rows, spark.range(1).select(F.lit(str(batch_id)).alias("batch")), path, "batch", version)

    def history(before: int | None) -> DataFrame:
        rows = read_parts(spark, path, schema, "batch", before)
        return rows if history_batches is None else rows.where(F.col("batch").isin([str(b) for b in history_batches]))

    return history(version).where(F.col("batch") == str(batch_id)), history(None)


def _all_copies(history: DataFrame, messages: DataFrame) -> DataFrame:
    """``messages`` with every stored copy of their ids, whoever sent it."""
    ids = messages.select("message_id").where(F.col("message_id").isNotNull()).distinct()
    return history.join(ids, "message_id", "left_semi").unionByName(messages.where(F.col("message_id").isNull()))


def merge_user_batch(
    spark: SparkSession,
    batch: DataFrame,
    zones: DataFrame,
    state: str,
    mart: str,
    batch_id,
    buckets: int = 16,
    history_batches: list | None = None,
) -> None:
    """Fold one batch of raw events into the user mart at ``mart``.

    Recomputed are the users with messages in the batch, or in what the batch held
    before a rerun, and those who sent another copy of one of these messages, since
    only one copy counts. They are recomputed from their whole stored history (stays
    span every batch); the mart is kept in ``buckets`` parts by user, and other
    users' rows are copied unchanged. Keep the number of buckets the same for a mart.
    """
    tagged = nearest_zone(ev.message_points(batch, require_sender=True), zones)
    replaced, history = _store(tagged, f"{state}/messages", batch_id, history_batches)
    arrived = replaced.unionByName(history.where(F.col("batch") == str(batch_id)))
    # Several steps read the changed users and their messages, so both are worked out once and written.
    changed = stored(_all_copies(history.unionByName(replaced), arrived).select("user_id").distinct())
    theirs = history.join(changed, "user_id", "left_semi")
    kept = ev.dedupe_messages(_all_copies(history, theirs)).join(changed, "user_id", "left_semi")
    messages = stored(kept.drop("batch", "message_from", "distance_km"))

    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets)).alias("bucket")
    touched = changed.select(bucket).distinct()
    others = read_parts(spark, mart, USER_MART_SCHEMA, "bucket").join(touched, "bucket", "left_semi").join(changed, "user_id", "left_anti")
    fresh = build_user_mart(messages).select(*USER_MART_COLUMNS, bucket)
    write_parts(fresh.unionByName(others), touched, mart, "bucket", time.time_ns())


def read_user_mart(spark: SparkSession, mart: str) -> DataFrame:
    """The incrementally kept user mart."""
    return read_parts(spark, mart, USER_MART_SCHEMA, "bucket").select(*USER_MART_COLUMNS)


def refresh_zone_batch(
    spark: SparkSession,
    batch: DataFrame,
    zones: DataFrame,
    state: str,
    mart: str,
    batch_id,
    week_year: str = "calendar",
    history_batches: list | None = None,
) -> None:
    """Fold one batch of raw events into the zone mart at ``mart`` (kept in parts by week).

    Affected weeks are those of the batch's rows, those of other copies of its messages
    (a closer copy can move a message), and every week that shares a month with them.
    They are recomputed from the stored history, with messages de-duplicated over
    all copies of their ids; a week without events left is emptied.
    """
    tagged = nearest_zone(ev.located_events(batch), zones)
    replaced, history = _store(tagged, f"{state}/events", batch_id, history_batches)
    arrived = replaced.unionByName(history.where(F.col("batch") == str(batch_id)))
    copies = _all_copies(history.unionByName(replaced), arrived.where(F.col("event_type") == "message"))
    periods = [week_label("date", week_year).alias("week"), month_label("date").alias("month")]
    new = arrived.select("date").union(copies.select("date")).distinct().select(*periods).distinct().collect()
    known = history.unionByName(replaced).select("date").distinct().select(*periods).distinct().collect()
    # A month's totals stand in the rows of all its weeks, and a week's row may carry the totals of either of its months.
    months = {r["month"] for r in new}
    weeks = {r["week"] for r in new} | {r["week"] for r in known if r["month"] in months}
    months |= {r["month"] for r in known if r["week"] in weeks}
    if not weeks:
        return

    in_scope = week_label("date", week_year).isin(sorted(weeks)) | month_label("date").isin(sorted(months))
    scope = history.where(in_scope)
    messages = _all_copies(history, scope.where(F.col("event_type") == "message"))
    events = ev.dedupe_messages(messages).unionByName(scope.where(F.col("event_type") != "message"))
    # Weeks and months are counted apart, so the events are worked out once and written.
    counted = stored(events.where(in_scope).select("event_type", "message_from", "zone_id", "date"))
    out = activity.zone_mart(counted, week_year).where(F.col("week").isin(sorted(weeks)))
    touched = spark.createDataFrame([(w,) for w in sorted(weeks)], "week string")
    write_parts(out.select(*ZONE_MART_COLUMNS), touched, mart, "week", time.time_ns())


def read_zone_mart(spark: SparkSession, mart: str) -> DataFrame:
    """The incrementally kept zone mart."""
    return read_parts(spark, mart, ZONE_MART_SCHEMA, "week").select(*ZONE_MART_COLUMNS)


def date_batches(spark: SparkSession, data_dir: str, days: int = 92) -> list[tuple[dt.date, dt.date]]:
    """Consecutive ranges of ``days`` partition dates covering the table."""
    r = common.events(spark, data_dir, spread_by=()).agg(F.min("date"), F.max("date")).first()
    if r[0] is None:
        return []
    out, lo = [], r[0]
    while lo <= r[1]:
        hi = min(lo + dt.timedelta(days=days - 1), r[1])
        out.append((lo, hi))
        lo = hi + dt.timedelta(days=1)
    return out


def batch_key(lo: dt.date, hi: dt.date) -> str:
    """Id of the batch covering partition dates ``lo`` to ``hi``."""
    return f"{lo:%Y%m%d}-{hi:%Y%m%d}"


def user_mart_incremental_merge(spark: SparkSession, data_dir: str, days: int = 183) -> DataFrame:
    """Build the user mart batch by batch (``days`` partition dates each) and return it."""
    base = common.output_path(spark, data_dir, f"incremental/user_mart_{days}d")
    zones = common.zones(spark, data_dir)
    batches = date_batches(spark, data_dir, days)
    keys = [batch_key(lo, hi) for lo, hi in batches]
    for i, (lo, hi) in enumerate(batches):
        raw = common.events(spark, data_dir, lo, hi)
        merge_user_batch(spark, raw, zones, f"{base}/state", f"{base}/mart", keys[i], history_batches=keys[: i + 1])
    return read_user_mart(spark, f"{base}/mart")


def zone_mart_incremental_refresh(spark: SparkSession, data_dir: str, days: int = 183) -> DataFrame:
    """Build the zone mart batch by batch (``days`` partition dates each) and return it."""
    base = common.output_path(spark, data_dir, f"incremental/zone_mart_{days}d")
    zones = common.zones(spark, data_dir)
    batches = date_batches(spark, data_dir, days)
    keys = [batch_key(lo, hi) for lo, hi in batches]
    for i, (lo, hi) in enumerate(batches):
        raw = common.events(spark, data_dir, lo, hi)
        refresh_zone_batch(spark, raw, zones, f"{base}/state", f"{base}/mart", keys[i], history_batches=keys[: i + 1])
    return read_zone_mart(spark, f"{base}/mart")
