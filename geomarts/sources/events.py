"""The social event log: a date-partitioned Parquet table with a nested payload."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("message_from", T.LongType()),
        T.StructField("message_to", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("message_ts", T.StringType()),
        T.StructField("reaction_from", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("subscription_channel", T.LongType()),
    ]
)

# Declared, never inferred: a footer with an unexpected type fails the read
# instead of silently changing a column.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event", PAYLOAD_SCHEMA),
        T.StructField("event_type", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def read_social_events(
    spark: SparkSession, path: str, first_date=None, last_date=None
) -> DataFrame:
    """Scan the event log with its declared schema.

    ``first_date`` and ``last_date`` (inclusive, either may be None) become a
    filter on ``date``. Over a ``date=``-partitioned directory Spark prunes whole
    partitions; over a single file the filter is pushed to the Parquet reader
    and skips row groups by their statistics.
    """
    return in_date_range(spark.read.schema(EVENT_SCHEMA).parquet(path), first_date, last_date)


def in_date_range(df: DataFrame, first_date=None, last_date=None) -> DataFrame:
    """The rows of ``df`` whose ``date`` lies between two dates (inclusive, either may be None)."""
    lo, hi = _as_date(first_date), _as_date(last_date)
    if lo is not None:
        df = df.where(F.col("date") >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col("date") <= F.lit(hi))
    return df


def flatten_events(events: DataFrame, leading: tuple[str, ...] = (), with_text: bool = True) -> DataFrame:
    """Flatten the payload into typed columns; ``user`` becomes ``subscriber``.

    ``leading`` names extra columns of ``events`` to put first; ``with_text``
    keeps the free-text ``message``. A NULL payload gives NULL payload
    columns; no row is dropped.
    """
    text = [F.col("event.message").alias("message")] if with_text else []
    return events.select(
        *leading,
        "event_type",
        F.col("event.message_id").alias("message_id"),
        F.col("event.message_from").alias("message_from"),
        F.col("event.message_to").alias("message_to"),
        *text,
        F.col("event.datetime").alias("datetime"),
        F.col("event.message_ts").alias("message_ts"),
        F.col("event.reaction_from").alias("reaction_from"),
        F.col("event.user").alias("subscriber"),
        F.col("event.subscription_channel").alias("subscription_channel"),
        "lat",
        "lon",
        "date",
    )


def narrow_events(events: DataFrame, fields) -> DataFrame:
    """The log with only the named payload fields (same shape otherwise).

    Useful before persisting the log for several branches: the free text and
    other unused fields are never read or held.
    """
    payload = F.when(F.col("event").isNotNull(), F.struct(*[F.col(f"event.{f}").alias(f) for f in fields]))
    return events.select(payload.alias("event"), "event_type", "lat", "lon", "date")
