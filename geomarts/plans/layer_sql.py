"""Reference SQL (DuckDB) for the city-tagged layer jobs in ``layer_jobs``."""

from geomarts.plans.sql_parts import EVENTS

GEO_EVENTS_LAYER_SQL = EVENTS + """
SELECT event_type, message_id, user_id, message_to, subscription_channel, event_time, lat, lon, zone_id, city,
       city_timezone, date
FROM tagged_events"""

# The rerun's default date is the table's latest partition date.
GEO_EVENTS_DATE_RERUN_SQL = GEO_EVENTS_LAYER_SQL + """
WHERE date = (SELECT max(date) FROM social_events)"""
