"""Per-user mobility: last position, current city, stays, home city, itinerary.

Input is geotagged messages with a sender (see
:func:`geomarts.operators.events.geotagged_messages`). A user's messages are
ordered by partition ``date``, then parsed ``event_time`` (NULL first), then
``message_id`` (NULL first); ``zone_id``, ``lat`` and ``lon`` break the
remaining ties so that every run gives the same answer.

Skew: one account may send a large share of all messages. Nothing here sorts
a whole user's history in one task. Per-user picks are aggregates with a
map-side partial step, and stays are cut in two levels (see
:func:`segment_stays`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km

LONG_STAY_DAYS = 27

# The zone's clock is used for local times; a zone without a time zone has none.
HOUR_KEY = ["user_id", "date", "_hour"]
_ORDER_FIELDS = ["date", "event_time", "message_id", "zone_id", "lat", "lon"]


def message_order() -> Column:
    """Total order of a user's messages as one struct (NULLs sort first)."""
    return F.struct(*[F.col(c) for c in _ORDER_FIELDS])


def _local_time(ts: Column, tz: Column) -> Column:
    return F.when(tz.isNotNull() & ts.isNotNull(), F.convert_timezone(F.lit("UTC"), tz, ts))


def current_city(msgs: DataFrame) -> DataFrame:
    """Zone and time zone of each user's last message by the message order.

    Columns: ``user_id, act_zone_id, act_city, act_timezone, last_date``.
    """
    last = F.max_by(F.struct("zone_id", "city", "city_timezone", "date"), message_order())
    return (
        msgs.groupBy("user_id")
        .agg(last.alias("_l"))
        .select(
            "user_id",
            F.col("_l.zone_id").alias("act_zone_id"),
            F.col("_l.city").alias("act_city"),
            F.col("_l.city_timezone").alias("act_timezone"),
            F.col("_l.date").alias("last_date"),
        )
    )


def last_local_time(msgs: DataFrame) -> DataFrame:
    """Time of each user's last message on the clock of the city it came from.

    Columns: ``user_id, event_time, timezone, local_time``; ``local_time`` is
    NULL without a time zone or without a parsable time.
    """
    last = F.max_by(F.struct("event_time", "city_timezone"), message_order())
    return (
        msgs.groupBy("user_id")
        .agg(last.alias("_l"))
        .select(
            "user_id",
            F.col("_l.event_time").alias("event_time"),
            F.col("_l.city_timezone").alias("timezone"),
            _local_time(F.col("_l.event_time"), F.col("_l.city_timezone")).alias("local_time"),
        )
    )


def last_location(msgs: DataFrame) -> DataFrame:
    """Each user's last known position, by event time then message id.

    The partition date plays no part. Columns: ``user_id, lat, lon, zone_id,
    city_timezone, event_time``.
    """
    order = F.struct("event_time", "message_id", "zone_id", "lat", "lon")
    last = F.max_by(F.struct("lat", "lon", "zone_id", "city_timezone", "event_time"), order)
    return msgs.groupBy("user_id").agg(last.alias("_l")).select(
        "user_id",
        F.col("_l.lat").alias("lat"),
        F.col("_l.lon").alias("lon"),
        F.col("_l.zone_id").alias("zone_id"),
        F.col("_l.city_timezone").alias("city_timezone"),
        F.col("_l.event_time").alias("event_time"),
    )


def _runs_within_hours(msgs: DataFrame) -> DataFrame:
    """Messages numbered within each user, date and hour: ``_pos``, and ``_run`` for runs in one city."""
    hour = F.coalesce(F.date_trunc("HOUR", F.col("event_time")), F.lit("0001-01-01 00:00:00").cast("timestamp_ntz"))
    rows = msgs.select("user_id", "message_id", "date", "event_time", "zone_id", "city", "lat", "lon").withColumn("_hour", hour)
    within = Window.partitionBy(*HOUR_KEY).orderBy("event_time", "message_id", "zone_id", "lat", "lon")
    previous = F.lag("city").over(within)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.withColumn("_pos", F.row_number().over(within))
        .withColumn("_flag", F.when(previous.isNotNull() & (previous != F.col("city")), 1).otherwise(0))
        .withColumn("_run", F.sum("_flag").over(upto))
    )


def _chained_runs(rows: DataFrame) -> DataFrame:
    """One row per run within an hour, with the stay (``trip_id``) it belongs to."""
    runs = rows.groupBy(*HOUR_KEY, "_run").agg(
        F.min("city").alias("city"),
        F.min_by("city", "_pos").alias("_first"),
        F.max_by("city", "_pos").alias("_last"),
        F.count(F.lit(1)).alias("msg_count"),
    )
    per_user = Window.partitionBy("user_id").orderBy("date", "_hour", "_run")
    previous = F.lag("_last").over(per_user)
    starts = F.when(previous.isNotNull() & (previous != F.col("_first")), 1).otherwise(0)
    upto = per_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return runs.withColumn("_start", starts).withColumn("trip_id", F.sum("_start").over(upto)).drop("_start", "_first", "_last")


def segment_stays(msgs: DataFrame) -> DataFrame:
    """Number each user's stays: maximal runs of consecutive messages in one city.

    ``trip_id`` is 0 at the user's first message and grows by one at every
    message whose city name differs from the previous message's. Silence never
    ends a stay, and two zones sharing a name form one stay.

    Gaps and islands in two levels, so a very active user is spread over many
    tasks: messages are cut into runs within one user, date and hour, and only the
    runs are chained per user. Their stays are joined back to the messages;
    :func:`stays` and :func:`stay_parts` need no such join.

    Columns: ``user_id, message_id, date, event_time, zone_id, city, trip_id``.
    """
    rows = _runs_within_hours(msgs)
    key = [*HOUR_KEY, "_run"]
    return rows.join(_chained_runs(rows).select(*key, "trip_id"), key).select(
        "user_id", "message_id", "date", "event_time", "zone_id", "city", "trip_id"
    )


def stay_parts(msgs: DataFrame) -> DataFrame:
    """Stays cut at the hour: ``user_id, trip_id, city, date, msg_count``, without going back to the messages."""
    return _chained_runs(_runs_within_hours(msgs)).select("user_id", "trip_id", "city", "date", "msg_count")


def stays(msgs: DataFrame) -> DataFrame:
    """One row per stay: city, first and last partition date, messages, length in days.

    Columns: ``user_id, trip_id, city, trip_start, trip_end, msg_count,
    trip_duration_days``; the length counts silence inside the stay.
    """
    return (
        stay_parts(msgs)
        .groupBy("user_id", "trip_id")
        .agg(
            F.min("city").alias("city"),
            F.min("date").alias("trip_start"),
            F.max("date").alias("trip_end"),
            F.sum("msg_count").alias("msg_count"),
        )
        .withColumn("trip_duration_days", F.datediff("trip_end", "trip_start"))
    )


def home_city(stays_df: DataFrame, longer_than_days: int = LONG_STAY_DAYS) -> DataFrame:
    """City of each user's latest stay lasting strictly more than ``longer_than_days``.

    Users without such a stay have no row. Columns: ``user_id, home_city,
    home_trip_id``.
    """
    return (
        stays_df.where(F.col("trip_duration_days") > longer_than_days)
        .groupBy("user_id")
        .agg(F.max_by(F.struct("city", "trip_id"), "trip_id").alias("_h"))
        .select("user_id", F.col("_h.city").alias("home_city"), F.col("_h.trip_id").alias("home_trip_id"))
    )


def fallback_home_city(stays_df: DataFrame) -> DataFrame:
    """City of each user's single stay with the most messages; ties to the later stay.

    Columns: ``user_id, freq_city, freq_trip_id, freq_msg_count``.
    """
    pick = F.max_by(F.struct("city", "trip_id", "msg_count"), F.struct("msg_count", "trip_id"))
    return stays_df.groupBy("user_id").agg(pick.alias("_f")).select(
        "user_id",
        F.col("_f.city").alias("freq_city"),
        F.col("_f.trip_id").alias("freq_trip_id"),
        F.col("_f.msg_count").alias("freq_msg_count"),
    )


def home_city_by_duration(stays_df: DataFrame, longer_than_days: int = LONG_STAY_DAYS) -> DataFrame:
    """Home by the written rule: latest long stay, else the longest stay (ties to the later).

    Columns: ``user_id, home_city, rule`` with rule ``long_stay`` or
    ``longest_stay``.
    """
    is_long = F.col("trip_duration_days") > longer_than_days
    return (
        stays_df.groupBy("user_id")
        .agg(
            F.max_by("city", F.when(is_long, F.col("trip_id"))).alias("_long"),
            F.max_by("city", F.struct("trip_duration_days", "trip_id")).alias("_longest"),
        )
        .select(
            "user_id",
            F.coalesce("_long", "_longest").alias("home_city"),
            F.when(F.col("_long").isNotNull(), F.lit("long_stay")).otherwise(F.lit("longest_stay")).alias("rule"),
        )
    )


def _ordered_cities(trips: Column) -> Column:
    return F.transform(F.array_sort(trips), lambda t: t["city"])


def travel_history(stays_df: DataFrame) -> DataFrame:
    """Number of stays and their cities in stay order, repeats included.

    Columns: ``user_id, travel_count, travel_array``. The list is sorted by
    ``trip_id`` inside the array, so it does not rely on row order surviving a
    shuffle.
    """
    return stays_df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("travel_count"),
        _ordered_cities(F.collect_list(F.struct("trip_id", "city"))).alias("travel_array"),
    )


def user_profile(msgs: DataFrame, stays_df: DataFrame, longer_than_days: int = LONG_STAY_DAYS) -> DataFrame:
    """The user mart's rows from geotagged messages and their stays.

    One aggregate per side, both keyed by ``user_id``, and one join:
    current city and local time from the last message; home city (latest long
    stay, else the stay with most messages, ties to the later), stay count and
    itinerary from the stays.

    Columns: ``user_id, act_city, act_timezone, home_city, travel_count,
    travel_array, local_time``.
    """
    last = msgs.groupBy("user_id").agg(
        F.max_by(F.struct("city", "city_timezone", "event_time"), message_order()).alias("_l")
    )
    is_long = F.col("trip_duration_days") > longer_than_days
    per_user = stays_df.groupBy("user_id").agg(
        F.max_by("city", F.when(is_long, F.col("trip_id"))).alias("_long"),
        F.max_by("city", F.struct("msg_count", "trip_id")).alias("_freq"),
        F.count(F.lit(1)).alias("travel_count"),
        _ordered_cities(F.collect_list(F.struct("trip_id", "city"))).alias("travel_array"),
    )
    return last.join(per_user, "user_id", "left").select(
        "user_id",
        F.col("_l.city").alias("act_city"),
        F.col("_l.city_timezone").alias("act_timezone"),
        F.coalesce("_long", "_freq").alias("home_city"),
        "travel_count",
        "travel_array",
        _local_time(F.col("_l.event_time"), F.col("_l.city_timezone")).alias("local_time"),
    )


def monthly_home_history(
    parts: DataFrame, last_month_date, longer_than_days: int = LONG_STAY_DAYS
) -> DataFrame:
    """Home city of every user as it stood at each month end.

    ``parts`` are the stays cut at the hour (:func:`stay_parts`).
    Messages are ordered by date first, so the messages up to a month end are a
    prefix of the user's history: earlier stays are unchanged and only the
    stay in progress is cut short. Per (user, stay, month) the running message
    count and last date give each stay's state at every month end; a stay that
    became long stays long, and counts only grow, so the home as of month M is
    a running maximum over months (one window over at most a few hundred
    month rows per user). Months run from the user's first month to the month
    of ``last_month_date`` (a Column or date), with no gaps.

    Columns: ``user_id, month, home_city``.
    """
    month = F.trunc("date", "month")
    per_month = parts.groupBy("user_id", "trip_id", month.alias("month_start")).agg(
        F.min("city").alias("city"), F.sum("msg_count").alias("n"), F.max("date").alias("last_date"),
        F.min("date").alias("first_date"),
    )
    w_trip = Window.partitionBy("user_id", "trip_id").orderBy("month_start")
    upto = Window.unboundedPreceding, Window.currentRow
    per_month = (
        per_month.withColumn("cum_n", F.sum("n").over(w_trip.rowsBetween(*upto)))
        .withColumn("start", F.min("first_date").over(w_trip.rowsBetween(*upto)))
        .withColumn("is_long", F.datediff("last_date", "start") > longer_than_days)
    )
    user_month = per_month.groupBy("user_id", "month_start").agg(
        F.max(F.when(F.col("is_long"), F.struct("trip_id", "city"))).alias("_long"),
        F.max(F.struct("cum_n", "trip_id", "city")).alias("_freq"),
    )
    end = last_month_date if isinstance(last_month_date, Column) else F.lit(last_month_date).cast("date")
    by_month = Window.partitionBy("user_id").orderBy("month_start")
    # A month without messages has the home of the last month with some.
    until = F.coalesce(F.add_months(F.lead("month_start").over(by_month), -1), F.trunc(end, "month"))
    home = F.coalesce(F.max("_long").over(by_month.rowsBetween(*upto))["city"], F.max("_freq").over(by_month.rowsBetween(*upto))["city"])
    return (
        user_month.withColumn("_until", until)
        .withColumn("home_city", home)
        .withColumn("_month", F.explode(F.sequence("month_start", "_until", F.expr("INTERVAL 1 MONTH"))))
        .select("user_id", F.date_format("_month", "yyyy-MM").alias("month"), "home_city")
    )


def home_city_changes(history: DataFrame) -> DataFrame:
    """Months in which a user's home city differs from the previous month's.

    Columns: ``user_id, month, from_city, to_city``; a user's first month never
    gives a row.
    """
    w = Window.partitionBy("user_id").orderBy("month")
    return (
        history.withColumn("from_city", F.lag("home_city").over(w))
        .withColumn("_has_prev", F.lag("month").over(w).isNotNull())
        .where(F.col("_has_prev") & ~F.col("from_city").eqNullSafe(F.col("home_city")))
        .select("user_id", "month", "from_city", F.col("home_city").alias("to_city"))
    )


def city_transitions(stays_df: DataFrame) -> DataFrame:
    """Monthly moves between cities: a stay followed by the user's next stay.

    The next stay is found with an equi-join on ``(user_id, trip_id + 1)``,
    which spreads a very mobile user over many tasks. ``month`` is that of the
    later stay's first date. Columns: ``month, from_city, to_city, moves,
    users``.
    """
    a = stays_df.select("user_id", (F.col("trip_id") + 1).alias("trip_id"), F.col("city").alias("from_city"))
    b = stays_df.select("user_id", "trip_id", F.col("city").alias("to_city"), "trip_start")
    return (
        a.join(b, ["user_id", "trip_id"])
        .groupBy(F.date_format("trip_start", "yyyy-MM").alias("month"), "from_city", "to_city")
        .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("user_id").alias("users"))
    )


def implausible_moves(msgs: DataFrame, max_speed: float = 1000.0, min_distance: float = 1.0) -> DataFrame:
    """Consecutive messages of a user too far apart (km) for the time between them (at ``max_speed`` km/h).

    Messages follow each other by event time, then message id (NULL first), ``lat``
    and ``lon``; those without a user or time are left out. Each hour of a user is
    ordered by itself. Then only the first and last message of every hour are ordered
    per user, so an account that sends a large share of all messages is spread.
    """
    order = ["event_time", "message_id", "lat", "lon"]
    hour = F.substring(F.col("event_time").cast("string"), 1, 13)
    rows = msgs.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "user_id", F.struct(*order, "zone_id").alias("here"), *order, hour.alias("_hour")
    )
    within = Window.partitionBy("user_id", "_hour").orderBy(*order)
    rows = rows.withColumn("_next", F.lead("here").over(within)).withColumn("_first", F.row_number().over(within) == 1)
    # The rows at the ends of hours share the NULL key; equal rows keep their hour's last one last.
    inner = F.when(~F.col("_first") & F.col("_next").isNotNull(), F.col("_hour"))
    across = Window.partitionBy("user_id", inner).orderBy(*order, F.col("_next").isNotNull().desc())
    moves = rows.withColumn("there", F.coalesce("_next", F.lead("here").over(across))).where(F.col("there").isNotNull())
    distance = haversine_km(F.col("here.lat"), F.col("here.lon"), F.col("there.lat"), F.col("there.lon"))
    least_time = F.make_dt_interval(secs=(F.col("distance_km") / F.lit(max_speed) * 3600).cast("decimal(18,6)"))
    return (
        moves.withColumn("distance_km", distance)
        .where((F.col("distance_km") > min_distance) & (F.col("there.event_time") - F.col("here.event_time") < least_time))
        .select(
            "user_id",
            F.col("here.message_id").alias("from_message_id"),
            F.col("there.message_id").alias("to_message_id"),
            F.col("here.event_time").alias("from_time"),
            F.col("there.event_time").alias("to_time"),
            F.col("here.zone_id").alias("from_zone_id"),
            F.col("there.zone_id").alias("to_zone_id"),
            "distance_km",
        )
    )
