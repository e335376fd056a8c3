"""Reference SQL (DuckDB) for the per-user jobs in ``user_jobs``."""

from geomarts.plans.sql_parts import EVENTS, MESSAGES, ORDER, STAYS, ZONES, RAW, LOCATED_MESSAGES, tag, dedupe

_LAST = f"""
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {ORDER.replace('NULLS FIRST', 'DESC NULLS LAST').replace('zone_id, lat, lon', 'zone_id DESC, lat DESC, lon DESC')}) AS rn FROM umsgs)
  WHERE rn = 1
)"""

CURRENT_CITY_SQL = MESSAGES + "," + _LAST + """
SELECT user_id, zone_id AS act_zone_id, city AS act_city, city_timezone AS act_timezone, date AS last_date FROM last"""

LAST_LOCAL_TIME_SQL = MESSAGES + "," + _LAST + """
SELECT user_id, event_time, city_timezone AS timezone,
       CASE WHEN city_timezone IS NOT NULL AND event_time IS NOT NULL
            THEN timezone(city_timezone, event_time AT TIME ZONE 'UTC') END AS local_time
FROM last"""

LAST_LOCATION_SQL = MESSAGES + """,
lastloc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC NULLS LAST,
                 message_id DESC NULLS LAST, zone_id DESC, lat DESC, lon DESC) AS rn FROM umsgs) WHERE rn = 1
)
SELECT user_id, lat, lon, zone_id, city_timezone, event_time FROM lastloc"""

SEGMENT_STAYS_SQL = MESSAGES + STAYS + """
SELECT user_id, message_id, date, event_time, zone_id, city, trip_id FROM seg"""

STAY_SUMMARY_SQL = MESSAGES + STAYS + """
SELECT user_id, trip_id, city, trip_start, trip_end, msg_count, trip_duration_days FROM stays"""

HOME_CITY_SQL = MESSAGES + STAYS + """
SELECT user_id, arg_max(city, trip_id) AS home_city, max(trip_id) AS home_trip_id
FROM stays WHERE trip_duration_days > 27 GROUP BY user_id"""

FALLBACK_HOME_CITY_SQL = MESSAGES + STAYS + """
SELECT user_id, city AS freq_city, trip_id AS freq_trip_id, msg_count AS freq_msg_count FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY msg_count DESC, trip_id DESC) AS rn FROM stays
) WHERE rn = 1"""

HOME_CITY_BY_DURATION_SQL = MESSAGES + STAYS + """,
longest AS (
  SELECT user_id, city FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY trip_duration_days DESC, trip_id DESC) AS rn FROM stays
  ) WHERE rn = 1
),
long AS (SELECT user_id, arg_max(city, trip_id) AS city FROM stays WHERE trip_duration_days > 27 GROUP BY user_id)
SELECT g.user_id, coalesce(l.city, g.city) AS home_city,
       CASE WHEN l.city IS NOT NULL THEN 'long_stay' ELSE 'longest_stay' END AS rule
FROM longest g LEFT JOIN long l USING (user_id)"""

TRAVEL_HISTORY_SQL = MESSAGES + STAYS + """
SELECT user_id, count(*) AS travel_count, list(city ORDER BY trip_id) AS travel_array FROM stays GROUP BY user_id"""

USER_MART_ROWS = MESSAGES + STAYS + "," + _LAST + """,
home AS (
  SELECT user_id,
         arg_max(city, trip_id) FILTER (WHERE trip_duration_days > 27) AS long_city,
         arg_max(city, (msg_count, trip_id)) AS freq_city,
         count(*) AS travel_count,
         list(city ORDER BY trip_id) AS travel_array
  FROM stays GROUP BY user_id
),
mart AS (
  SELECT l.user_id, l.city AS act_city, l.city_timezone AS act_timezone, coalesce(h.long_city, h.freq_city) AS home_city,
         h.travel_count, h.travel_array,
         CASE WHEN l.city_timezone IS NOT NULL AND l.event_time IS NOT NULL
              THEN timezone(l.city_timezone, l.event_time AT TIME ZONE 'UTC') END AS local_time
  FROM last l LEFT JOIN home h USING (user_id)
)"""

USER_MART_SQL = USER_MART_ROWS + """
SELECT user_id, act_city, act_timezone, home_city, travel_count, travel_array, local_time FROM mart"""

CITY_RESIDENTS_AND_VISITORS_SQL = USER_MART_ROWS + """,
cities AS (SELECT home_city AS city FROM mart UNION SELECT act_city FROM mart)
SELECT c.city,
       (SELECT count(*) FROM mart m WHERE m.home_city = c.city) AS residents,
       (SELECT count(*) FROM mart m WHERE m.act_city = c.city) AS present,
       (SELECT count(*) FROM mart m WHERE m.act_city = c.city AND m.home_city <> c.city) AS visitors,
       (SELECT count(*) FROM mart m WHERE m.home_city = c.city AND m.act_city <> c.city) AS away
FROM cities c WHERE c.city IS NOT NULL"""

CITY_TRANSITION_FLOWS_SQL = MESSAGES + STAYS + """
SELECT strftime(b.trip_start, '%Y-%m') AS month, a.city AS from_city, b.city AS to_city,
       count(*) AS moves, count(DISTINCT a.user_id) AS users
FROM stays a JOIN stays b ON b.user_id = a.user_id AND b.trip_id = a.trip_id + 1
GROUP BY 1, 2, 3"""

STAY_DURATION_BY_CITY_SQL = MESSAGES + STAYS + """
SELECT city, count(*) AS stays, count(DISTINCT user_id) AS users, avg(trip_duration_days) AS avg_days,
       max(trip_duration_days) AS max_days, count(*) FILTER (WHERE trip_duration_days > 27) AS long_stays
FROM stays GROUP BY city"""

USER_ZONE_DWELL_DAYS_SQL = MESSAGES + """
SELECT user_id, zone_id, count(DISTINCT date) AS active_days, count(*) AS messages, min(date) AS first_date,
       max(date) AS last_date
FROM umsgs GROUP BY user_id, zone_id"""

USER_DAILY_ZONES_SQL = MESSAGES + """
SELECT user_id, date, count(*) AS messages, count(DISTINCT zone_id) AS zone_count,
       list(DISTINCT zone_id ORDER BY zone_id) AS zone_ids
FROM umsgs GROUP BY user_id, date"""

USER_ACTIVITY_PROFILE_SQL = "WITH " + ",\n".join([ZONES, RAW]) + """,
rows_ AS (
  SELECT row_number() OVER () AS rid, event_type, message_id, actor AS user_id, lat, lon, date FROM raw
  WHERE event_type IN ('message', 'reaction', 'subscription') AND actor IS NOT NULL
),
loc AS (SELECT * FROM rows_ WHERE lat IS NOT NULL AND lon IS NOT NULL),
""" + tag("loc", "tagged") + """,
allrows AS (
  SELECT rid, event_type, message_id, user_id, lat, lon, date, zone_id, distance_km FROM tagged
  UNION ALL
  SELECT rid, event_type, message_id, user_id, lat, lon, date, NULL::INTEGER, NULL::DOUBLE FROM rows_
  WHERE lat IS NULL OR lon IS NULL
),
counted AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY distance_km NULLS LAST, zone_id NULLS FIRST,
                                 date, lat NULLS FIRST, lon NULLS FIRST, user_id) AS rn
    FROM allrows WHERE event_type = 'message' AND message_id IS NOT NULL
  ) WHERE rn = 1
  UNION ALL
  SELECT * FROM allrows WHERE NOT (event_type = 'message' AND message_id IS NOT NULL)
)
SELECT user_id,
       count(*) FILTER (WHERE event_type = 'message') AS messages,
       count(*) FILTER (WHERE event_type = 'reaction') AS reactions,
       count(*) FILTER (WHERE event_type = 'subscription') AS subscriptions,
       count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS located,
       count(DISTINCT zone_id) AS zones, min(date) AS first_date, max(date) AS last_date
FROM counted GROUP BY user_id"""

# Months from each user's first month to the month of the table's latest date;
# home as of each month end from the messages on or before it.
MONTHLY_HOME_CITY_HISTORY_ROWS = MESSAGES + """,
months AS (
  SELECT u.user_id, CAST(m AS DATE) AS month_start
  FROM (SELECT user_id, date_trunc('month', min(date)) AS first_month FROM umsgs GROUP BY user_id) u,
       LATERAL generate_series(u.first_month, (SELECT date_trunc('month', max(date)) FROM social_events), INTERVAL 1 MONTH) g(m)
),
prefix AS (
  SELECT m.user_id, m.month_start, u.* EXCLUDE (user_id)
  FROM months m JOIN umsgs u ON u.user_id = m.user_id AND u.date <= last_day(m.month_start)
),
pflags AS (
  SELECT *, CASE WHEN lag(city) OVER w IS NOT NULL AND lag(city) OVER w <> city THEN 1 ELSE 0 END AS flag
  FROM prefix WINDOW w AS (PARTITION BY user_id, month_start ORDER BY """ + ORDER + """)
),
pseg AS (
  SELECT *, sum(flag) OVER (PARTITION BY user_id, month_start ORDER BY """ + ORDER + """
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_id
  FROM pflags
),
pstays AS (
  SELECT user_id, month_start, trip_id, min(city) AS city, count(*) AS msg_count,
         date_diff('day', min(date), max(date)) AS dur
  FROM pseg GROUP BY user_id, month_start, trip_id
),
history AS (
  SELECT user_id, strftime(month_start, '%Y-%m') AS month,
         coalesce(arg_max(city, trip_id) FILTER (WHERE dur > 27), arg_max(city, (msg_count, trip_id))) AS home_city
  FROM pstays GROUP BY user_id, month_start
)"""

MONTHLY_HOME_CITY_HISTORY_SQL = MONTHLY_HOME_CITY_HISTORY_ROWS + """
SELECT user_id, month, home_city FROM history"""

HOME_CITY_CHANGES_SQL = MONTHLY_HOME_CITY_HISTORY_ROWS + """
SELECT user_id, month, from_city, to_city FROM (
  SELECT user_id, month, lag(home_city) OVER (PARTITION BY user_id ORDER BY month) AS from_city,
         home_city AS to_city, lag(month) OVER (PARTITION BY user_id ORDER BY month) AS prev_month
  FROM history
) WHERE prev_month IS NOT NULL AND from_city IS DISTINCT FROM to_city"""

# The as-of mart with the default cutoff: the last day of the month before the
# table's latest partition date.
USER_MART_AS_OF_SQL = USER_MART_SQL.replace(
    "FROM social_events\n)", "FROM social_events\n  WHERE date <= (SELECT date_trunc('month', max(date)) - INTERVAL 1 DAY FROM social_events)\n)", 1
)
