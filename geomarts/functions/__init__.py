"""Column expressions shared by the operators; all are built-in Spark functions."""

from geomarts.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector_km
from geomarts.functions.numbers import decimal_comma_number
from geomarts.functions.periods import month_label, week_label
from geomarts.functions.timeparse import TIME_TEXT_PATTERN, event_time_text, parse_utc_time

__all__ = [
    "EARTH_RADIUS_KM",
    "TIME_TEXT_PATTERN",
    "decimal_comma_number",
    "event_time_text",
    "haversine_km",
    "month_label",
    "parse_utc_time",
    "unit_vector_km",
    "week_label",
]
