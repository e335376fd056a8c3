"""Reference SQL (DuckDB) for the source and geotagging jobs in ``geotag_jobs``."""

from geomarts.plans.sql_parts import CENTRES, EVENTS, MESSAGES, RAW, ZONES, haversine

READ_CITY_CENTRES_SQL = f"""WITH {CENTRES}
SELECT id, city, lat, lng, (lat IS NOT NULL AND lng IS NOT NULL) AS usable FROM centres"""

ZONE_DIMENSION_SQL = f"""WITH {ZONES}
SELECT zone_id, city, zlat AS lat, zlng AS lng, timezone FROM zones"""

READ_SOCIAL_EVENTS_SQL = """SELECT event_type, event.message_id AS message_id, event.message_from AS message_from,
       event.message_to AS message_to, event.message AS message, event.datetime AS datetime,
       event.message_ts AS message_ts, event.reaction_from AS reaction_from, event."user" AS subscriber,
       event.subscription_channel AS subscription_channel, lat, lon, date
FROM social_events"""

EVENT_TIME_PARSE_SQL = f"""WITH {RAW}
SELECT event_type, message_id, date, time_text, event_time FROM raw"""

MESSAGE_EVENTS_SQL = """SELECT event.message_id AS message_id, CAST(event.message_from AS VARCHAR) AS user_id,
       event.message_from AS message_from, event.message_to AS message_to,
       coalesce(event.datetime, event.message_ts) AS event_datetime, event.message AS message,
       event_type, lat, lon, date
FROM social_events WHERE event_type = 'message' AND lat IS NOT NULL AND lon IS NOT NULL"""

REACTION_EVENTS_SQL = """SELECT event.reaction_from AS user_id, event.datetime AS datetime, lat, lon, date
FROM social_events WHERE event_type = 'reaction' AND lat IS NOT NULL AND lon IS NOT NULL"""

SUBSCRIPTION_EVENTS_SQL = """SELECT event."user" AS user_id, event.subscription_channel AS subscription_channel,
       event.datetime AS datetime, lat, lon, date
FROM social_events WHERE event_type = 'subscription' AND lat IS NOT NULL AND lon IS NOT NULL"""

NEAREST_ZONE_SQL = MESSAGES + """
SELECT message_id, user_id, event_time, lat, lon, date, zone_id, city, city_timezone, distance_km FROM tagged_all"""

DEDUPE_MESSAGES_SQL = MESSAGES + """
SELECT message_id, user_id, event_time, lat, lon, date, zone_id, city, city_timezone, distance_km FROM msgs"""

ZONE_RUNNER_UP_MARGIN_SQL = MESSAGES + f""",
ranked AS (
  SELECT m.rid, m.message_id, m.lat, m.lon, z.zone_id, {haversine('m.lat', 'm.lon', 'z.zlat', 'z.zlng')} AS km,
         row_number() OVER (PARTITION BY m.rid ORDER BY {haversine('m.lat', 'm.lon', 'z.zlat', 'z.zlng')}, z.zone_id) AS rn
  FROM loc_msgs m CROSS JOIN zones z
)
SELECT a.message_id, a.lat, a.lon, a.zone_id, a.km AS nearest_km, b.zone_id AS runner_up_zone_id,
       b.km AS runner_up_km, b.km - a.km AS margin_km
FROM ranked a LEFT JOIN ranked b ON b.rid = a.rid AND b.rn = 2
WHERE a.rn = 1"""

ZONE_ASSIGNMENT_QUALITY_SQL = EVENTS + """
SELECT zone_id, count(*) AS events, avg(distance_km) AS avg_km, max(distance_km) AS max_km,
       count(*) FILTER (WHERE distance_km > 50.0::DOUBLE) AS far_events
FROM tagged_events GROUP BY zone_id"""

UNLOCATED_EVENT_POSITIONS_SQL = MESSAGES + """,
bare AS (
  SELECT row_number() OVER () AS rid, event_type, message_id, actor AS user_id, event_time, date FROM raw
  WHERE event_type IN ('message', 'reaction', 'subscription') AND (lat IS NULL OR lon IS NULL)
),
placed AS (
  SELECT b.rid, m.*, row_number() OVER (PARTITION BY b.rid ORDER BY m.event_time DESC, m.message_id DESC NULLS LAST,
                                        m.zone_id DESC, m.lat DESC, m.lon DESC) AS rn
  FROM bare b JOIN msgs m ON m.user_id = b.user_id AND m.event_time <= b.event_time
)
SELECT b.event_type, b.message_id, b.user_id, b.event_time, b.date, p.lat, p.lon, p.zone_id, p.event_time AS position_time
FROM bare b LEFT JOIN placed p ON p.rid = b.rid AND p.rn = 1"""
