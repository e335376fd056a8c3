"""Reference SQL (DuckDB) for the per-zone jobs in ``zone_jobs``."""

from geomarts.plans.sql_parts import EVENTS, MESSAGES, RAW, ZONES, tag

_CAL_WEEK = "(CAST(year(date) AS VARCHAR) || '-W' || lpad(CAST(weekofyear(date) AS VARCHAR), 2, '0'))"
_ISO_WEEK = "(CAST(isoyear(date) AS VARCHAR) || '-W' || lpad(CAST(weekofyear(date) AS VARCHAR), 2, '0'))"
_MONTH = "strftime(date, '%Y-%m')"


def _zone_mart(week: str, silent: bool) -> str:
    having = "" if silent else "WHERE week_message > 0"
    month_rule = (
        "coalesce(min(month) FILTER (WHERE event_type = 'message'), min(month))"
        if silent
        else "min(month) FILTER (WHERE event_type = 'message')"
    )
    return EVENTS + f""",
g AS (SELECT *, {week} AS week, {_MONTH} AS month FROM geo),
weekly AS (
  SELECT week, zone_id,
         count(*) FILTER (WHERE event_type = 'message') AS week_message,
         count(*) FILTER (WHERE event_type = 'reaction') AS week_reaction,
         count(*) FILTER (WHERE event_type = 'subscription') AS week_subscription,
         count(DISTINCT message_from) FILTER (WHERE event_type = 'message') AS week_user
  FROM g GROUP BY week, zone_id
),
w2m AS (SELECT week, {month_rule} AS month FROM g GROUP BY week),
monthly AS (
  SELECT month, zone_id,
         count(*) FILTER (WHERE event_type = 'message') AS month_message,
         count(*) FILTER (WHERE event_type = 'reaction') AS month_reaction,
         count(*) FILTER (WHERE event_type = 'subscription') AS month_subscription,
         count(DISTINCT message_from) FILTER (WHERE event_type = 'message') AS month_user
  FROM g GROUP BY month, zone_id
)
SELECT w.week, w.zone_id, w.week_message, w.week_reaction, w.week_subscription, w.week_user, m.month,
       coalesce(mo.month_message, 0) AS month_message, coalesce(mo.month_reaction, 0) AS month_reaction,
       coalesce(mo.month_subscription, 0) AS month_subscription, coalesce(mo.month_user, 0) AS month_user
FROM (SELECT * FROM weekly {having}) w
JOIN w2m m ON m.week = w.week
LEFT JOIN monthly mo ON mo.month = m.month AND mo.zone_id = w.zone_id"""


ZONE_MART_SQL = _zone_mart(_CAL_WEEK, silent=False)
ZONE_MART_ISO_WEEKS_SQL = _zone_mart(_ISO_WEEK, silent=False)
ZONE_MART_WITH_SILENT_WEEKS_SQL = _zone_mart(_CAL_WEEK, silent=True)

WEEKLY_EVENT_COUNTS_SQL = EVENTS + f"""
SELECT {_CAL_WEEK} AS week, zone_id,
       count(*) FILTER (WHERE event_type = 'message') AS week_message,
       count(*) FILTER (WHERE event_type = 'reaction') AS week_reaction,
       count(*) FILTER (WHERE event_type = 'subscription') AS week_subscription
FROM geo GROUP BY 1, 2"""

MONTHLY_EVENT_COUNTS_SQL = EVENTS + f"""
SELECT {_MONTH} AS month, zone_id,
       count(*) FILTER (WHERE event_type = 'message') AS month_message,
       count(*) FILTER (WHERE event_type = 'reaction') AS month_reaction,
       count(*) FILTER (WHERE event_type = 'subscription') AS month_subscription
FROM geo GROUP BY 1, 2"""

WEEKLY_ACTIVE_USERS_SQL = MESSAGES + f"""
SELECT {_CAL_WEEK} AS week, zone_id, count(DISTINCT message_from) AS week_user FROM msgs GROUP BY 1, 2"""

MONTHLY_ACTIVE_USERS_SQL = MESSAGES + f"""
SELECT {_MONTH} AS month, zone_id, count(DISTINCT message_from) AS month_user FROM msgs GROUP BY 1, 2"""

WEEK_TO_MONTH_SQL = MESSAGES + f"""
SELECT {_CAL_WEEK} AS week, min({_MONTH}) AS month FROM msgs GROUP BY 1"""

ZONE_WEEKLY_NEW_USERS_SQL = MESSAGES + f""",
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date NULLS FIRST, event_time NULLS FIRST,
                 message_id NULLS FIRST, zone_id, lat, lon) AS rn FROM umsgs) WHERE rn = 1
)
SELECT {_CAL_WEEK} AS week, zone_id, count(*) AS new_users FROM firsts GROUP BY 1, 2"""

ZONE_ROLLING_ACTIVE_USERS_SQL = MESSAGES + """,
days AS (SELECT DISTINCT date, zone_id FROM umsgs)
SELECT d.date, d.zone_id, count(DISTINCT u.message_from) AS active_users, count(*) AS messages_in_window
FROM days d JOIN umsgs u ON u.zone_id = d.zone_id AND u.date BETWEEN d.date - INTERVAL 27 DAY AND d.date
GROUP BY d.date, d.zone_id"""

ZONE_DAILY_EVENT_COUNTS_SQL = EVENTS + """
SELECT date, zone_id,
       count(*) FILTER (WHERE event_type = 'message') AS messages,
       count(*) FILTER (WHERE event_type = 'reaction') AS reactions,
       count(*) FILTER (WHERE event_type = 'subscription') AS subscriptions,
       count(DISTINCT message_from) FILTER (WHERE event_type = 'message') AS senders
FROM geo GROUP BY date, zone_id"""

ZONE_EVENT_TOTALS_SQL = EVENTS + """
SELECT zone_id,
       count(*) FILTER (WHERE event_type = 'message') AS messages,
       count(*) FILTER (WHERE event_type = 'reaction') AS reactions,
       count(*) FILTER (WHERE event_type = 'subscription') AS subscriptions,
       count(DISTINCT user_id) AS actors, min(date) AS first_date, max(date) AS last_date
FROM geo GROUP BY zone_id"""

TIMEZONE_DAILY_ACTIVE_USERS_SQL = MESSAGES + """
SELECT date, city_timezone AS timezone, count(DISTINCT message_from) AS senders, count(*) AS messages
FROM umsgs GROUP BY 1, 2"""

ZONE_LOCAL_HOUR_ACTIVITY_SQL = MESSAGES + """
SELECT zone_id, CAST(hour(timezone(city_timezone, event_time AT TIME ZONE 'UTC')) AS INTEGER) AS local_hour,
       count(*) AS messages, count(DISTINCT message_from) AS senders
FROM msgs WHERE city_timezone IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2"""

_SUBS = "WITH " + ",\n".join([ZONES, RAW]) + """,
subs AS (
  SELECT row_number() OVER () AS rid, subscriber AS user_id, subscription_channel, lat, lon FROM raw
  WHERE event_type = 'subscription' AND lat IS NOT NULL AND lon IS NOT NULL AND subscription_channel IS NOT NULL
),
""" + tag("subs", "tsubs")

CHANNEL_ZONE_REACH_SQL = _SUBS + """
SELECT subscription_channel, zone_id, count(*) AS subscriptions, count(DISTINCT user_id) AS subscribers
FROM tsubs GROUP BY 1, 2"""

TOP_CHANNELS_PER_ZONE_SQL = _SUBS + """,
per AS (
  SELECT zone_id, subscription_channel, count(DISTINCT user_id) AS subscribers FROM tsubs GROUP BY 1, 2
  HAVING count(DISTINCT user_id) > 0
)
SELECT zone_id, CAST(rank AS INTEGER) AS rank, subscription_channel, subscribers FROM (
  SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY subscribers DESC, subscription_channel) AS rank FROM per
) WHERE rank <= 10"""
