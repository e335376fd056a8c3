"""Streaming jobs: each starts a query over an event stream and returns it.

Queries use ``trigger(availableNow=True)`` by default: they process all input
present at start, in micro-batches, and stop; run again later (for example on
a schedule) they continue from the checkpoint. Pass ``trigger`` (for example
``{"processingTime": "1 minute"}``) to run continuously instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geomarts.operators import activity
from geomarts.operators import events as ev
from geomarts.operators.geotag import nearest_zone
from geomarts.operators.social import direct_messages
from geomarts.sources.layout import checkpointed
from geomarts.sources.parts import is_written, read_parts, write_parts
from geomarts.streaming.merge import BUCKET, upsert_best

DEDUPE_COLUMNS = [
    "message_id", "user_id", "event_time", "lat", "lon", "date", "zone_id", "city", "city_timezone", "distance_km",
]
DAILY_COLUMNS = ["date", "zone_id", "messages", "reactions", "subscriptions", "senders"]
KEPT_SCHEMA = (
    "message_id bigint, user_id string, event_time timestamp_ntz, lat double, lon double, date date, "
    "zone_id int, city string, city_timezone string, distance_km double, bucket bigint"
)
OTHERS_SCHEMA = "event_type string, date date, zone_id int, batch bigint"
DAILY_SCHEMA = "date date, zone_id int, messages bigint, reactions bigint, subscriptions bigint, senders bigint"


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None):
    return df.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))


def _foreach(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return _writer(stream, checkpoint, trigger).foreachBatch(fn).start()


def geotag_stream(stream: DataFrame, zones: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every located message, reaction and subscription, city-tagged, to a
    table partitioned by date. The file sink's log commits each micro-batch
    once, so readers never see a partial or repeated batch."""
    from geomarts.plans.layer_jobs import build_geo_events

    layer = build_geo_events(stream, zones)
    return _writer(layer, checkpoint, trigger).format("parquet").outputMode("append").partitionBy("date").option("path", path).start()


def contact_edge_stream(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each new symmetric contact edge once.

    Each direct message yields both directions; streaming de-duplication on
    ``(u1, u2)`` keeps the edges already emitted in the checkpointed state
    store, so an edge is written the first time it is seen and never again.
    """
    dm = direct_messages(stream).select(
        F.col("event.message_from").cast("string").alias("a"), F.col("event.message_to").cast("string").alias("b")
    )
    both = F.array(
        F.struct(F.col("a").alias("u1"), F.col("b").alias("u2")), F.struct(F.col("b").alias("u1"), F.col("a").alias("u2"))
    )
    edges = dm.select(F.inline(both)).dropDuplicates(["u1", "u2"])
    return _writer(edges, checkpoint, trigger).format("parquet").outputMode("append").option("path", path).start()


def merge_messages(tagged: DataFrame, path: str, batch_id: int, bucket_width: int) -> None:
    """Merge geotagged messages into the table of kept copies at ``path``.

    Rows are bucketed by id range (``bucket_width`` ids each), so a batch of recent ids
    replaces few buckets; each id keeps its copy nearest its zone centre. Rows without
    id are all kept, in a bucket of their micro-batch.
    """
    bucket = F.coalesce(F.floor(F.col("message_id") / F.lit(bucket_width)), F.lit(-1 - int(batch_id))).cast("long")
    order = [F.col("distance_km"), F.col("zone_id"), F.col("date"), F.col("lat"), F.col("lon")]
    upsert_best(tagged.select(*DEDUPE_COLUMNS, bucket.alias(BUCKET)), path, KEPT_SCHEMA, "message_id", order, batch_id)


def read_kept_messages(spark: SparkSession, path: str) -> DataFrame:
    """The kept copy of every message that has arrived."""
    return read_parts(spark, path, KEPT_SCHEMA, BUCKET).select(*DEDUPE_COLUMNS)


def message_dedupe_stream(
    stream: DataFrame,
    zones: DataFrame,
    path: str,
    checkpoint: str,
    bucket_width: int = 10_000_000,
    trigger: dict | None = None,
    require_sender: bool = False,
) -> StreamingQuery:
    """Keep one geotagged row per message id as copies stream in; a closer copy
    arriving later replaces the kept one. Read the result with :func:`read_kept_messages`."""

    def batch(df: DataFrame, batch_id: int) -> None:
        tagged = checkpointed(nearest_zone(ev.message_points(df, require_sender=require_sender), zones))
        merge_messages(tagged, path, batch_id, bucket_width)

    return _foreach(stream, batch, checkpoint, trigger)


def zone_daily_count_stream(
    stream: DataFrame,
    zones: DataFrame,
    path: str,
    checkpoint: str,
    state_path: str,
    bucket_width: int = 10_000_000,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep per-day, per-zone counts current as events stream in.

    Per micro-batch: messages are merged into the table of kept copies (so a late,
    closer copy moves its message to another day or zone), reactions and subscriptions
    are stored, and every day that gained or may have lost an event is counted anew.
    The days that held a copy before are looked up in what earlier micro-batches
    stored, so a micro-batch that is run again counts the same days. No row is dropped
    for being late. Read the result with :func:`read_daily_counts`.
    """
    kept_path = f"{state_path}/kept_messages"
    others_path = f"{state_path}/other_events"

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        geo = checkpointed(nearest_zone(ev.located_events(df), zones))
        messages = geo.where(F.col("event_type") == "message")
        merge_messages(messages, kept_path, batch_id, bucket_width)
        others = geo.where(F.col("event_type") != "message").select(
            "event_type", "date", "zone_id", F.lit(int(batch_id)).cast("long").alias("batch")
        )
        if not is_written(spark, others_path, OTHERS_SCHEMA, "batch", batch_id):
            write_parts(others, others, others_path, "batch", batch_id)

        before = read_parts(spark, kept_path, KEPT_SCHEMA, BUCKET, before=batch_id)
        moved = before.join(messages.select("message_id"), "message_id", "left_semi").select("date")
        touched = geo.select("date").union(moved).distinct()
        days = [r["date"] for r in touched.collect()]
        kept = read_parts(spark, kept_path, KEPT_SCHEMA, BUCKET).select(
            F.lit("message").alias("event_type"), "date", "zone_id", F.col("user_id").cast("long").alias("message_from")
        )
        stored = read_parts(spark, others_path, OTHERS_SCHEMA, "batch").drop("batch")
        rows = kept.unionByName(stored, allowMissingColumns=True).where(F.col("date").isin(days))
        write_parts(activity.zone_daily_counts(rows).select(*DAILY_COLUMNS), touched, path, "date", batch_id)

    return _foreach(stream, batch, checkpoint, trigger)


def read_daily_counts(spark: SparkSession, path: str) -> DataFrame:
    """The daily counts as they stand after the last complete micro-batch."""
    return read_parts(spark, path, DAILY_SCHEMA, "date")
