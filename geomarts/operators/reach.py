"""Distinct users over any span of days, from small stored summaries.

Distinct counts of days can't be added up, as a user may be active on several. A HyperLogLog
sketch per zone and day can: the union of sketches estimates the distinct users of all their
days, without the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_SCHEMA = "date date, zone_id int, sketch binary"
#: Size of a sketch as a power of two: the standard error is 0.8 %, and a sketch takes 16 KB at most.
PRECISION = 14


def daily_sketches(tagged: DataFrame) -> DataFrame:
    """One sketch of the users of each ``date`` and ``zone_id``; rows without a user count for nothing."""
    known = tagged.where("user_id IS NOT NULL")
    return known.groupBy("date", "zone_id").agg(F.hll_sketch_agg("user_id", PRECISION).alias("sketch"))


def reach(sketches: DataFrame, *by: str) -> DataFrame:
    """``approx_users``, the distinct users of all ``sketches`` that share the columns ``by``."""
    return sketches.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_users"))


def monthly_reach(sketches: DataFrame) -> DataFrame:
    """Distinct users per zone for every span of months that begins and ends with an active one.

    Columns: ``zone_id, first_month, last_month`` (``yyyy-MM``) and ``approx_users``. Days are
    united to months first, so a span reads one sketch a month.
    """
    months = sketches.groupBy("zone_id", F.date_format("date", "yyyy-MM").alias("month")).agg(F.hll_union_agg("sketch").alias("sketch"))
    ends = months.groupBy("zone_id").agg(F.collect_list("month").alias("_months"))
    first = ends.select("zone_id", "_months", F.explode("_months").alias("first_month"))
    spans = first.select("zone_id", "first_month", F.explode("_months").alias("last_month")).where("first_month <= last_month")
    within = spans.join(months, "zone_id").where("month BETWEEN first_month AND last_month")
    return reach(within, "zone_id", "first_month", "last_month")
