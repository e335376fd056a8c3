"""Selections of the event log by kind, geotagged, and message de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.timeparse import event_time_text, parse_utc_time
from geomarts.operators.geotag import nearest_zone

KINDS = ("message", "reaction", "subscription")


def _located():
    return F.col("lat").isNotNull() & F.col("lon").isNotNull()


def actor_text():
    """The acting user as text: sender for messages, reactor for reactions,
    subscriber for every other kind; each as stored (bigint in decimal)."""
    return (
        F.when(F.col("event_type") == "message", F.col("event.message_from").cast("string"))
        .when(F.col("event_type") == "reaction", F.col("event.reaction_from"))
        .otherwise(F.col("event.user"))
    )


def message_events(events: DataFrame) -> DataFrame:
    """Located messages with the payload flattened and a text ``user_id``.

    Only ``event_type`` exactly ``message`` (case counts) with both coordinates;
    copies and repeated ids are kept. ``event_datetime`` is the stored time
    text, ``datetime`` else ``message_ts``.
    """
    return events.where((F.col("event_type") == "message") & _located()).select(
        F.col("event.message_id").alias("message_id"),
        F.col("event.message_from").cast("string").alias("user_id"),
        F.col("event.message_from").alias("message_from"),
        F.col("event.message_to").alias("message_to"),
        event_time_text().alias("event_datetime"),
        F.col("event.message").alias("message"),
        "event_type",
        "lat",
        "lon",
        "date",
    )


def reaction_events(events: DataFrame) -> DataFrame:
    """Located reactions: ``user_id`` (reacting user as stored), ``datetime``, place and date."""
    return events.where((F.col("event_type") == "reaction") & _located()).select(
        F.col("event.reaction_from").alias("user_id"),
        F.col("event.datetime").alias("datetime"),
        "lat",
        "lon",
        "date",
    )


def subscription_events(events: DataFrame) -> DataFrame:
    """Located subscriptions: subscriber, channel, ``datetime``, place and date."""
    return events.where((F.col("event_type") == "subscription") & _located()).select(
        F.col("event.user").alias("user_id"),
        F.col("event.subscription_channel").alias("subscription_channel"),
        F.col("event.datetime").alias("datetime"),
        "lat",
        "lon",
        "date",
    )


def located_events(events: DataFrame, kinds=KINDS) -> DataFrame:
    """Located events of the given kinds with actor text and parsed UTC time.

    Columns: ``event_type, message_id, user_id, message_from, message_to,
    subscription_channel, event_time, lat, lon, date``.
    """
    return events.where(F.col("event_type").isin(*kinds) & _located()).select(
        "event_type",
        F.col("event.message_id").alias("message_id"),
        actor_text().alias("user_id"),
        F.col("event.message_from").alias("message_from"),
        F.col("event.message_to").alias("message_to"),
        F.col("event.subscription_channel").alias("subscription_channel"),
        parse_utc_time(event_time_text()).alias("event_time"),
        "lat",
        "lon",
        "date",
    )


def unlocated_events(events: DataFrame, kinds=KINDS) -> DataFrame:
    """Events of the given kinds that lack a coordinate: ``event_type, message_id, user_id, event_time, date``."""
    return events.where(F.col("event_type").isin(*kinds) & ~_located()).select(
        "event_type",
        F.col("event.message_id").alias("message_id"),
        actor_text().alias("user_id"),
        parse_utc_time(event_time_text()).alias("event_time"),
        "date",
    )


def message_points(events: DataFrame, require_sender: bool = False) -> DataFrame:
    """Located messages reduced to what geotagged jobs need.

    Columns: ``message_id, user_id, message_from, event_time, lat, lon, date``.
    With ``require_sender`` rows without ``message_from`` are left out.
    """
    cond = (F.col("event_type") == "message") & _located()
    if require_sender:
        cond = cond & F.col("event.message_from").isNotNull()
    return events.where(cond).select(
        F.col("event.message_id").alias("message_id"),
        F.col("event.message_from").cast("string").alias("user_id"),
        F.col("event.message_from").alias("message_from"),
        parse_utc_time(event_time_text()).alias("event_time"),
        "lat",
        "lon",
        "date",
    )


def keep_nearest_copy(tagged: DataFrame, keyed) -> DataFrame:
    """Keep, among rows where ``keyed`` holds, one row per ``message_id``: the
    copy nearest its zone centre (then lower ``zone_id``, earlier ``date``,
    lower ``lat`` and ``lon``); keep every other row.

    Only the keyed rows are shuffled. The two kinds are disjoint and the filters
    reach the scan, so no row is geotagged twice.
    """
    w = Window.partitionBy("message_id").orderBy("distance_km", "zone_id", "date", "lat", "lon")
    ranked = tagged.where(keyed).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    return ranked.unionByName(tagged.where(~keyed))


def dedupe_messages(tagged: DataFrame) -> DataFrame:
    """Keep one row per ``message_id``: the delivery nearest its zone centre.

    Ties go to the lower ``zone_id``, then the earlier ``date``, lower ``lat``
    and ``lon``; what still ties is an exact copy. Rows with a NULL id are all
    kept and never gathered under the NULL key.
    """
    return keep_nearest_copy(tagged, F.col("message_id").isNotNull())


def geotagged_messages(
    events: DataFrame, zones: DataFrame, require_sender: bool = True, dedupe: bool = True
) -> DataFrame:
    """Located messages with their nearest zone, one row per message id.

    Columns: ``message_id, user_id, message_from, event_time, lat, lon, date,
    zone_id, city, city_timezone, distance_km``. ``require_sender`` keeps only
    rows with a sender (the per-user jobs); the zone counts keep all.
    """
    tagged = nearest_zone(message_points(events, require_sender), zones)
    return dedupe_messages(tagged) if dedupe else tagged


def geotagged_events(events: DataFrame, zones: DataFrame, dedupe: bool = True) -> DataFrame:
    """Located messages, reactions and subscriptions with their nearest zone.

    Messages sharing a ``message_id`` count once (the copy nearest its centre);
    reactions and subscriptions keep every row.
    """
    tagged = nearest_zone(located_events(events), zones)
    if not dedupe:
        return tagged
    return keep_nearest_copy(tagged, (F.col("event_type") == "message") & F.col("message_id").isNotNull())
