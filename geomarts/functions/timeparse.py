"""Parsing of the event log's time text into UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time text: date, ' ' or 'T', time with up to six fractional digits,
# then optionally 'Z' or an offset '+HH:mm' / '-HH:mm'. Groups: 1 date, 2 time,
# 3 zone suffix.
TIME_TEXT_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def event_time_text(event: str = "event") -> Column:
    """The event's time text: ``datetime`` when not NULL, else ``message_ts``.

    An empty or junk ``datetime`` is still chosen; only NULL falls through.
    """
    return F.coalesce(F.col(f"{event}.datetime"), F.col(f"{event}.message_ts"))


def parse_utc_time(text) -> Column:
    """Parse time text as a UTC ``timestamp_ntz``.

    Text without an offset is already UTC; text with one is moved to the same
    instant in UTC (``2024-01-01T10:00:00+10:00`` gives 2024-01-01 00:00:00).
    Anything else, including impossible dates and times, gives NULL. The result
    does not depend on the session time zone.
    """
    t = F.col(text) if isinstance(text, str) else text
    ok = t.rlike(TIME_TEXT_PATTERN)
    suffix = F.regexp_extract(t, TIME_TEXT_PATTERN, 3)
    local = F.replace(F.substring(t, F.lit(1), F.length(t) - F.length(suffix)), F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz")
    offset_minutes = (
        F.substring(suffix, 2, 2).cast("int") * F.lit(60) + F.substring(suffix, 5, 2).cast("int")
    ) * F.when(F.substring(suffix, 1, 1) == F.lit("-"), F.lit(-1)).otherwise(F.lit(1))
    shifted = F.when(
        (suffix == F.lit("")) | (suffix == F.lit("Z")), local
    ).otherwise(F.timestamp_add("MINUTE", -offset_minutes, local))
    return F.when(ok, shifted)
