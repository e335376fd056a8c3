"""Reference SQL (DuckDB) for the jobs in ``proximity_jobs``, from all pairs of users."""

from geomarts.plans.sql_parts import LAST_LOCATION, MESSAGES, RAW, haversine

_NEAR = f"{haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 1.0"

CROSSED_PATHS_SQL = f"""WITH {RAW},
spots AS MATERIALIZED (
  SELECT DISTINCT CAST(message_from AS VARCHAR) AS u, CAST(event_time AS DATE) AS day, lat, lon FROM raw
  WHERE event_type = 'message' AND lat IS NOT NULL AND lon IS NOT NULL AND message_from IS NOT NULL AND event_time IS NOT NULL
),
met AS (SELECT DISTINCT a.u AS user_left, b.u AS user_right, a.day FROM spots a JOIN spots b ON a.day = b.day AND a.u < b.u WHERE {_NEAR}),
wrote AS (
  SELECT DISTINCT CAST(least(message_from, message_to) AS VARCHAR) AS u, CAST(greatest(message_from, message_to) AS VARCHAR) AS v
  FROM raw WHERE event_type = 'message'
)
SELECT user_left, user_right, count(*) AS days, min(day) AS first_day, max(day) AS last_day,
       EXISTS (SELECT 1 FROM wrote WHERE (u = user_left AND v = user_right) OR (u = user_right AND v = user_left)) AS contacted
FROM met GROUP BY user_left, user_right"""

GATHERING_SPOTS_SQL = MESSAGES.replace("WITH ", "WITH RECURSIVE ", 1) + LAST_LOCATION + f""",
near AS MATERIALIZED (SELECT a.user_id AS u, b.user_id AS v, a.lat, a.lon FROM lastloc a JOIN lastloc b ON {_NEAR}),
core AS MATERIALIZED (SELECT u, any_value(lat) AS lat, any_value(lon) AS lon FROM near GROUP BY u HAVING count(*) >= 5),
links AS MATERIALIZED (SELECT u, v FROM near WHERE u IN (SELECT u FROM core) AND v IN (SELECT u FROM core)),
reached(u, v) AS (SELECT u, u FROM core UNION SELECT r.u, l.v FROM reached r JOIN links l ON l.u = r.v),
spots AS (SELECT u, min(v) AS spot_id FROM reached GROUP BY u)
SELECT spot_id, count(*) AS core_users,
       (SELECT count(DISTINCT v) FROM near n JOIN spots t ON t.u = n.u WHERE t.spot_id = s.spot_id) AS users, avg(lat) AS lat, avg(lon) AS lon
FROM spots s JOIN core USING (u) GROUP BY spot_id"""
