"""As-of join: what was last known of a user at the time of an event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.sources.layout import checkpointed

#: A position, in the order in which positions of one user supersede each other.
POSITION = ["event_time", "message_id", "zone_id", "lat", "lon"]


def with_last_positions(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Give each event its user's last located message at or before its time.

    ``events`` has ``event_type, message_id, user_id, event_time, date``, ``messages`` what
    :func:`geomarts.operators.events.geotagged_messages` returns. Adds ``lat, lon, zone_id,
    position_time``, all NULL without such a message, an actor or a readable time.

    Time is cut into slices of a day. Within a slice one window finds the last position; the
    newest position of each slice is handed on to the user's later ones. So a user with very
    many events is spread over as many tasks as there are days, and never sorted as a whole.
    """
    position = F.struct(*POSITION)
    own = ["event_type", "message_id", "date"]
    known = messages.where("user_id IS NOT NULL AND event_time IS NOT NULL").select("user_id", "event_time", position.alias("_at"))
    usable = F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    asked = events.where(usable).select("user_id", "event_time", F.struct(*own).alias("_event"))
    day = F.to_date("event_time").alias("_day")
    rows = checkpointed(known.unionByName(asked, allowMissingColumns=True).select("*", day))

    upto = Window.partitionBy("user_id", "_day").orderBy("event_time", F.col("_event").isNotNull(), "_at")
    upto = upto.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("_last", F.last("_at", ignorenulls=True).over(upto)).where("_event IS NOT NULL")

    earlier = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("user_id", "_day").agg(F.max("_at").alias("_newest"))
    handed = checkpointed(days.select("user_id", "_day", F.last("_newest", ignorenulls=True).over(earlier).alias("_handed")))
    placed = found.join(handed, ["user_id", "_day"]).withColumn("_at", F.coalesce("_last", "_handed"))

    at = [F.col("_at.lat"), F.col("_at.lon"), F.col("_at.zone_id"), F.col("_at.event_time").alias("position_time")]
    columns = ["event_type", "message_id", "user_id", "event_time", "date"]
    located = placed.select("_event.*", "user_id", "event_time", *at).select(*columns, "lat", "lon", "zone_id", "position_time")
    return located.unionByName(events.where(~usable).select(*columns), allowMissingColumns=True)
