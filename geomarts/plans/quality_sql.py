"""Reference SQL (DuckDB) for the data-quality jobs in ``quality_jobs``."""

from geomarts.plans.sql_parts import RAW

INVALID_EVENT_QUARANTINE_SQL = "WITH " + RAW + """,
checked AS (
  SELECT *, CASE
    WHEN event_type IS NULL OR event_type NOT IN ('message', 'reaction', 'subscription', 'registration') THEN 'unknown_type'
    WHEN no_payload THEN 'no_payload'
    WHEN actor IS NULL THEN 'no_actor'
    WHEN event_type = 'message' AND message_id IS NULL THEN 'no_message_id'
    WHEN event_type = 'subscription' AND subscription_channel IS NULL THEN 'no_channel'
    WHEN event_time IS NULL THEN 'bad_time'
  END AS reason
  FROM raw
)
SELECT reason, event_type, message_id, message_from, message_to, datetime, message_ts, reaction_from, subscriber,
       subscription_channel, lat, lon, date
FROM checked WHERE reason IS NOT NULL"""

SAMPLE_EVENTS_SQL = "WITH " + RAW.replace(
    "FROM social_events\n)", ", event.message AS message FROM social_events\n)", 1
) + """
SELECT actor AS key, event_type, message_id, message_from, message_to, message, datetime, message_ts,
       reaction_from, subscriber, subscription_channel, lat, lon, date
FROM raw
WHERE actor IS NOT NULL
  AND ('0x' || substr(md5(actor || ':42'), 1, 8))::UBIGINT < 0.1::DOUBLE * 4294967296.0::DOUBLE"""

DUPLICATE_MESSAGE_REPORT_SQL = """WITH m AS (
  SELECT event.message_id AS message_id, event, event_type, lat, lon, date FROM social_events
  WHERE event_type = 'message' AND event.message_id IS NOT NULL
)
SELECT message_id, count(*) AS row_count,
       count(DISTINCT (event, event_type, lat, lon, date)) AS distinct_rows,
       count(DISTINCT (lat, lon)) AS distinct_locations,
       min(date) AS first_date, max(date) AS last_date
FROM m GROUP BY message_id HAVING count(*) >= 2"""

LATE_ARRIVAL_REPORT_SQL = "WITH " + RAW + """
SELECT date, count(*) AS rows, count(*) FILTER (WHERE event_time IS NULL) AS untimed_rows,
       count(*) FILTER (WHERE CAST(event_time AS DATE) < date) AS late_rows,
       count(*) FILTER (WHERE CAST(event_time AS DATE) > date) AS early_rows,
       CAST(max(date_diff('day', CAST(event_time AS DATE), date)) AS INTEGER) AS max_lag_days
FROM raw GROUP BY date"""

LOCATION_COVERAGE_REPORT_SQL = """SELECT date, event_type, count(*) AS rows,
       count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS located,
       count(*) FILTER (WHERE (lat IS NULL) <> (lon IS NULL)) AS half_located,
       count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) / count(*) AS located_share
FROM social_events GROUP BY date, event_type"""
