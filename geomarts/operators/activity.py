"""Per-zone activity: event counts and distinct senders per week, month and day.

Input is geotagged events (:func:`geomarts.operators.events.geotagged_events`)
with messages already de-duplicated. Every measure is an aggregate with a
map-side partial step, so a zone holding a large share of all events is
combined on the map side before the shuffle. Distinct counts are exact unless
the name says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.periods import month_label, week_label

WEEK_MEASURES = ["week_message", "week_reaction", "week_subscription", "week_user"]
MONTH_MEASURES = ["month_message", "month_reaction", "month_subscription", "month_user"]


def _is(kind: str):
    return F.col("event_type") == kind


def with_periods(df: DataFrame, week_year: str = "calendar") -> DataFrame:
    """Add ``week`` and ``month`` labels from the partition ``date``."""
    return df.withColumn("week", week_label("date", week_year)).withColumn("month", month_label("date"))


def period_counts(geo: DataFrame, period: str, prefix: str) -> DataFrame:
    """Messages, reactions, subscriptions and distinct senders per ``(period, zone_id)``.

    ``<prefix>_user`` counts distinct non-NULL ``message_from`` of messages only.
    """
    return geo.groupBy(period, "zone_id").agg(
        F.count_if(_is("message")).alias(f"{prefix}_message"),
        F.count_if(_is("reaction")).alias(f"{prefix}_reaction"),
        F.count_if(_is("subscription")).alias(f"{prefix}_subscription"),
        F.count_distinct(F.when(_is("message"), F.col("message_from"))).alias(f"{prefix}_user"),
    )


def weekly_event_counts(geo: DataFrame, week_year: str = "calendar") -> DataFrame:
    """Counts of each kind per ``(week, zone_id)`` with any event."""
    return period_counts(with_periods(geo, week_year), "week", "week").drop("week_user")


def monthly_event_counts(geo: DataFrame) -> DataFrame:
    """Counts of each kind per ``(month, zone_id)`` with any event."""
    return period_counts(with_periods(geo), "month", "month").drop("month_user")


def active_users(msgs: DataFrame, period: str, name: str, approx_rsd: float | None = None) -> DataFrame:
    """Distinct non-NULL senders per ``(period, zone_id)`` having a message.

    With ``approx_rsd`` the count is a HyperLogLog++ estimate with that relative
    standard deviation; it is exact-or-near for small sets and 0 only for none.
    """
    sender = F.col("message_from")
    agg = F.count_distinct(sender) if approx_rsd is None else F.approx_count_distinct(sender, approx_rsd)
    return with_periods(msgs).groupBy(period, "zone_id").agg(agg.alias(name))


def week_to_month(msgs: DataFrame, week_year: str = "calendar") -> DataFrame:
    """The one month of each week label: the earliest month among its messages in any zone."""
    return with_periods(msgs, week_year).groupBy("week").agg(F.min("month").alias("month"))


def zone_mart(geo: DataFrame, week_year: str = "calendar", include_silent: bool = False) -> DataFrame:
    """Weekly and monthly counts per zone, one row per ``(week, zone_id)``.

    Rows are week-zones with a message (with ``include_silent`` also those with
    only reactions or subscriptions). Each week gets one month, the earliest
    among its messages in any zone (or among its events of any kind when the
    week has no message anywhere). Monthly measures are those of the whole
    month and zone, repeated on each week row. Absent counts are 0.

    Plan: one aggregate per period over the same geotagged input (whose
    de-duplication shuffle is reused), the week-to-month map derived from the
    weekly aggregate, and two equi-joins on small aggregated tables, which
    adaptive execution broadcasts after measuring them.
    """
    g = with_periods(geo, week_year)
    weekly = g.groupBy("week", "zone_id").agg(
        F.count_if(_is("message")).alias("week_message"),
        F.count_if(_is("reaction")).alias("week_reaction"),
        F.count_if(_is("subscription")).alias("week_subscription"),
        F.count_distinct(F.when(_is("message"), F.col("message_from"))).alias("week_user"),
        F.min(F.when(_is("message"), F.col("month"))).alias("_msg_month"),
        F.min("month").alias("_any_month"),
    )
    monthly = period_counts(g, "month", "month")
    months = weekly.groupBy("week").agg(
        F.coalesce(F.min("_msg_month"), F.min("_any_month")).alias("month")
        if include_silent
        else F.min("_msg_month").alias("month")
    )
    rows = weekly if include_silent else weekly.where(F.col("week_message") > 0)
    out = rows.join(months, "week").join(monthly, ["month", "zone_id"], "left")
    return out.select(
        "week", "zone_id", *WEEK_MEASURES, "month", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in MONTH_MEASURES]
    )


def zone_daily_counts(geo: DataFrame) -> DataFrame:
    """Per ``(date, zone_id)``: messages, reactions, subscriptions, distinct senders."""
    return geo.groupBy("date", "zone_id").agg(
        F.count_if(_is("message")).alias("messages"),
        F.count_if(_is("reaction")).alias("reactions"),
        F.count_if(_is("subscription")).alias("subscriptions"),
        F.count_distinct(F.when(_is("message"), F.col("message_from"))).alias("senders"),
    )


def zone_totals(geo: DataFrame) -> DataFrame:
    """All-time counts per zone, distinct actors of any kind, first and last day."""
    return geo.groupBy("zone_id").agg(
        F.count_if(_is("message")).alias("messages"),
        F.count_if(_is("reaction")).alias("reactions"),
        F.count_if(_is("subscription")).alias("subscriptions"),
        F.count_distinct("user_id").alias("actors"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def first_message_zones(msgs: DataFrame, week_year: str = "calendar") -> DataFrame:
    """Per ``(week, zone_id)``, the users whose first geotagged message is there."""
    order = F.struct("date", "event_time", "message_id", "zone_id", "lat", "lon")
    firsts = msgs.groupBy("user_id").agg(F.min_by(F.struct("date", "zone_id"), order).alias("_f"))
    return (
        firsts.select(week_label(F.col("_f.date"), week_year).alias("week"), F.col("_f.zone_id").alias("zone_id"))
        .groupBy("week", "zone_id")
        .agg(F.count(F.lit(1)).alias("new_users"))
    )


def rolling_active_users(msgs: DataFrame, days: int = 28) -> DataFrame:
    """Distinct senders per zone over the ``days`` days ending on each active date.

    Exact, without copying rows into every window they belong to: for each
    (zone, user) the active dates are sorted, and each date makes the user
    count from that date until the next active date or until the window runs
    out, whichever is first. These intervals do not overlap, so a +1/-1 change
    per interval end and a running sum over each zone's dates give the
    distinct count. The running sum is over one row per (zone, date), so a busy
    zone or a very active user never lands whole in one task.

    Columns: ``date, zone_id, active_users, messages_in_window``.
    """
    day = F.datediff("date", F.lit("1970-01-01").cast("date"))
    user_days = msgs.groupBy("zone_id", "user_id", day.alias("d")).agg(F.count(F.lit(1)).alias("n"))
    w_user = Window.partitionBy("zone_id", "user_id").orderBy("d")
    spans = user_days.withColumn(
        "_until", F.least(F.coalesce(F.lead("d").over(w_user), F.lit(2**31 - 1)), F.col("d") + days)
    )
    deltas = spans.select("zone_id", F.col("d"), F.lit(1).alias("delta")).unionByName(
        spans.select("zone_id", F.col("_until").alias("d"), F.lit(-1).alias("delta"))
    )
    per_day = deltas.groupBy("zone_id", "d").agg(F.sum("delta").alias("delta"))
    counts = user_days.groupBy("zone_id", "d").agg(F.sum("n").alias("n"))
    w_zone = Window.partitionBy("zone_id").orderBy("d")
    active = per_day.withColumn(
        "active_users", F.sum("delta").over(w_zone.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    msgs_window = counts.withColumn("messages_in_window", F.sum("n").over(w_zone.rangeBetween(-(days - 1), 0)))
    return msgs_window.join(active, ["zone_id", "d"]).select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("d")).alias("date"),
        "zone_id",
        F.col("active_users").cast("bigint").alias("active_users"),
        F.col("messages_in_window").cast("bigint").alias("messages_in_window"),
    )


def retention_cohorts(msgs: DataFrame, last_month: str) -> DataFrame:
    """How many users who first appeared in a zone in one month still send messages in later ones.

    A cohort is the zone and month of a user's first message. It has a row for every
    month up to ``last_month`` (``yyyy-MM``), 0 where none of its users was active.
    Messages merge to one row per user and month before anything is ordered.
    """
    order = F.struct("date", "event_time", "message_id", "zone_id", "lat", "lon")
    months = msgs.groupBy("user_id", month_label(F.col("date")).alias("month")).agg(F.min_by("zone_id", order).alias("zone_id"))
    by_month = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    number = lambda month: F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")
    active = months.select(
        F.first("zone_id").over(by_month).alias("zone_id"), F.first("month").over(by_month).alias("cohort_month"), "month"
    ).withColumn("months_later", number(F.col("month")) - number(F.col("cohort_month")))
    counts = active.groupBy("zone_id", "cohort_month", "months_later").agg(F.count(F.lit(1)).alias("users"))
    cohorts = counts.groupBy("zone_id", "cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("months_later", "users"))).alias("_users")
    )
    span = F.sequence(F.lit(0), number(F.lit(last_month)) - number(F.col("cohort_month")))
    return cohorts.withColumn("months_later", F.explode(span)).select(
        "zone_id",
        "cohort_month",
        "months_later",
        F.try_element_at("_users", F.lit(0)).alias("cohort_users"),
        F.coalesce(F.try_element_at("_users", F.col("months_later")), F.lit(0).cast("bigint")).alias("active_users"),
    )
