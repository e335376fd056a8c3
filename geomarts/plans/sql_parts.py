"""Shared pieces of the DuckDB reference SQL that the tests compare the jobs with.

The reference SQL is written the naive way on purpose: every message is
paired with every zone, every user's whole history is one window, and every
pair of users in a zone is formed. That keeps it independent of the Spark
plans it checks. Tables are the views ``social_events``, ``city_centres``
and ``city_time_zones``.
"""

from __future__ import annotations

# pi / 180 and the Earth radius, as in geomarts.functions.geo.
_D = "0.017453292519943295::DOUBLE"

# Time text: date, ' ' or 'T', time with up to six fractional digits, optional
# 'Z' or '+HH:mm' / '-HH:mm' (groups: 1 date, 2 time, 3 zone suffix).
TIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)(Z|[+-][0-9]{2}:[0-9]{2})?$"


def parse_time(t: str) -> str:
    """SQL expression: time text ``t`` as a UTC TIMESTAMP, NULL when not a time."""
    p = f"'{TIME_PATTERN}'"
    suffix = f"regexp_extract({t}, {p}, 3)"
    offset = (
        f"(CASE WHEN {suffix} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN {suffix}[1] = '-' THEN -1 ELSE 1 END) * "
        f"(CAST({suffix}[2:3] AS INTEGER) * 60 + CAST({suffix}[5:6] AS INTEGER)) END)"
    )
    local = f"try_cast(regexp_extract({t}, {p}, 1) || ' ' || regexp_extract({t}, {p}, 2) AS TIMESTAMP)"
    return (
        f"(CASE WHEN regexp_full_match(coalesce({t}, ''), {p}) "
        f"AND CAST(regexp_extract({t}, {p}, 2)[1:2] AS INTEGER) < 24 "
        f"THEN {local} - to_minutes({offset}) END)"
    )


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """SQL expression: haversine km, same association of operations as the jobs."""
    s_dphi = f"sin(({lat2} * {_D} - {lat1} * {_D}) / 2.0::DOUBLE)"
    s_dlam = f"sin(({lon2} * {_D} - {lon1} * {_D}) / 2.0::DOUBLE)"
    a = f"({s_dphi} * {s_dphi} + cos({lat1} * {_D}) * cos({lat2} * {_D}) * {s_dlam} * {s_dlam})"
    return f"(12742.0::DOUBLE * asin(sqrt(CASE WHEN {a} > 1.0::DOUBLE THEN 1.0::DOUBLE ELSE {a} END)))"


def _number(col: str) -> str:
    cleaned = f"regexp_replace(replace({col}, ',', '.'), '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({cleaned}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({cleaned} AS DOUBLE) END)"


CENTRES = f"""centres AS (
  SELECT id, city, {_number('lat')} AS lat, {_number('lng')} AS lng FROM city_centres
)"""

ZONES = f"""{CENTRES},
zones AS (
  SELECT c.id AS zone_id, c.city, c.lat AS zlat, c.lng AS zlng, t.timezone
  FROM centres c LEFT JOIN city_time_zones t ON t.city = c.city
  WHERE c.lat IS NOT NULL AND c.lng IS NOT NULL
)"""

RAW = f"""raw AS (
  SELECT event_type,
         event.message_id AS message_id,
         event.message_from AS message_from,
         event.message_to AS message_to,
         event.datetime AS datetime,
         event.message_ts AS message_ts,
         event.reaction_from AS reaction_from,
         event."user" AS subscriber,
         event.subscription_channel AS subscription_channel,
         event IS NULL AS no_payload,
         lat, lon, date,
         coalesce(event.datetime, event.message_ts) AS time_text,
         {parse_time('coalesce(event.datetime, event.message_ts)')} AS event_time,
         CASE WHEN event_type = 'message' THEN CAST(event.message_from AS VARCHAR)
              WHEN event_type = 'reaction' THEN event.reaction_from
              ELSE event."user" END AS actor
  FROM social_events
)"""


def tag(source: str, name: str) -> str:
    """CTE ``name``: every row of ``source`` (needs ``rid``, ``lat``, ``lon``) with its nearest zone."""
    return f"""{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.*, z.zone_id, z.city, z.timezone AS city_timezone,
           {haversine('s.lat', 's.lon', 'z.zlat', 'z.zlng')} AS distance_km,
           row_number() OVER (PARTITION BY s.rid ORDER BY {haversine('s.lat', 's.lon', 'z.zlat', 'z.zlng')}, z.zone_id) AS rn
    FROM {source} s CROSS JOIN zones z
  ) WHERE rn = 1
)"""


def dedupe(source: str, name: str) -> str:
    """CTE ``name``: one row per non-NULL message_id (nearest its centre), all NULL ids."""
    return f"""{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY distance_km, zone_id, date, lat, lon) AS rn
    FROM {source} WHERE message_id IS NOT NULL
  ) WHERE rn = 1
  UNION ALL
  SELECT * FROM {source} WHERE message_id IS NULL
)"""


LOCATED_MESSAGES = """loc_msgs AS (
  SELECT row_number() OVER () AS rid, message_id, CAST(message_from AS VARCHAR) AS user_id, message_from,
         event_time, lat, lon, date
  FROM raw WHERE event_type = 'message' AND lat IS NOT NULL AND lon IS NOT NULL
)"""

SENDER_MESSAGES = """sender_pts AS (SELECT * FROM loc_msgs WHERE message_from IS NOT NULL)"""

# Geotagged messages: all located messages (msgs) and those with a sender (umsgs).
MESSAGES = (
    "WITH "
    + ",\n".join(
        [
            ZONES,
            RAW,
            LOCATED_MESSAGES,
            tag("loc_msgs", "tagged_all"),
            dedupe("tagged_all", "msgs"),
            SENDER_MESSAGES,
            tag("sender_pts", "tagged_senders"),
            dedupe("tagged_senders", "umsgs"),
        ]
    )
)

# Every geotagged event of the three kinds, messages de-duplicated.
EVENTS = (
    "WITH "
    + ",\n".join(
        [
            ZONES,
            RAW,
            """loc_events AS (
  SELECT row_number() OVER () AS rid, event_type, message_id, actor AS user_id, message_from, message_to,
         subscription_channel, event_time, lat, lon, date
  FROM raw WHERE event_type IN ('message', 'reaction', 'subscription') AND lat IS NOT NULL AND lon IS NOT NULL
)""",
            tag("loc_events", "tagged_events"),
            dedupe("(SELECT * FROM tagged_events WHERE event_type = 'message')", "dedup_events"),
            """geo AS (
  SELECT * FROM dedup_events
  UNION ALL SELECT * FROM tagged_events WHERE event_type <> 'message'
)""",
        ]
    )
)

# Message order of a user: date, event time, id (NULLs first), then zone and place.
ORDER = "date NULLS FIRST, event_time NULLS FIRST, message_id NULLS FIRST, zone_id, lat, lon"

# Stays on top of MESSAGES: per-message trip_id (seg) and one row per stay (stays).
STAYS = """,
flags AS (
  SELECT *, CASE WHEN lag(city) OVER (PARTITION BY user_id ORDER BY {order}) IS NOT NULL
                  AND lag(city) OVER (PARTITION BY user_id ORDER BY {order}) <> city THEN 1 ELSE 0 END AS flag
  FROM umsgs
),
seg AS (
  SELECT *, CAST(sum(flag) OVER (PARTITION BY user_id ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS trip_id
  FROM flags
),
stays AS (
  SELECT user_id, trip_id, min(city) AS city, min(date) AS trip_start, max(date) AS trip_end,
         count(*) AS msg_count, CAST(date_diff('day', min(date), max(date)) AS INTEGER) AS trip_duration_days
  FROM seg GROUP BY user_id, trip_id
)""".format(order=ORDER)

# Last location per user on top of MESSAGES (by event time, then id).
LAST_LOCATION = """,
lastloc AS (
  SELECT user_id, lat, lon, zone_id, city_timezone, event_time FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC NULLS LAST, message_id DESC NULLS LAST,
                                 zone_id DESC, lat DESC, lon DESC) AS rn
    FROM umsgs
  ) WHERE rn = 1
)"""

# Channels and contacts on top of MESSAGES.
SOCIAL = """,
chans AS (
  SELECT DISTINCT subscriber AS user_id, subscription_channel AS channel FROM raw
  WHERE event_type = 'subscription' AND subscriber IS NOT NULL AND subscription_channel IS NOT NULL
),
contacts AS (
  SELECT DISTINCT CAST(message_from AS VARCHAR) AS u1, CAST(message_to AS VARCHAR) AS u2 FROM raw
  WHERE event_type = 'message' AND message_from IS NOT NULL AND message_to IS NOT NULL
  UNION
  SELECT DISTINCT CAST(message_to AS VARCHAR), CAST(message_from AS VARCHAR) FROM raw
  WHERE event_type = 'message' AND message_from IS NOT NULL AND message_to IS NOT NULL
)"""


def pairs(same_zone: bool = True, radius_km: float = 1.0) -> str:
    """CTE ``near``: every pair of last locations within the radius (optionally in one zone)."""
    cond = "a.zone_id = b.zone_id AND " if same_zone else ""
    return f""",
near AS (
  SELECT a.user_id AS user_left, b.user_id AS user_right, a.zone_id, a.city_timezone,
         {haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_km
  FROM lastloc a JOIN lastloc b ON {cond}a.user_id < b.user_id
  WHERE {haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= {float(radius_km)!r}::DOUBLE
),
shared AS (
  SELECT n.user_left, n.user_right, any_value(n.zone_id) AS zone_id, any_value(n.city_timezone) AS city_timezone,
         any_value(n.distance_km) AS distance_km, count(*) AS shared_channels
  FROM near n JOIN chans l ON l.user_id = n.user_left JOIN chans r ON r.user_id = n.user_right AND r.channel = l.channel
  GROUP BY n.user_left, n.user_right
),
recs AS (
  SELECT s.* FROM shared s
  WHERE NOT EXISTS (SELECT 1 FROM contacts c WHERE c.u1 = s.user_left AND c.u2 = s.user_right)
)"""
