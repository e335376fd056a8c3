"""Reference SQL (DuckDB) for the social jobs in ``social_jobs``.

Recommendations are stamped with the logical run time used by the jobs: the
start (UTC) of the day after the table's latest partition date.
"""

from geomarts.plans.sql_parts import LAST_LOCATION, MESSAGES, RAW, SOCIAL, pairs

_AS_OF = "(SELECT CAST(max(date) + INTERVAL 1 DAY AS TIMESTAMP) FROM social_events)"

USER_CHANNELS_SQL = "WITH " + RAW + """
SELECT subscriber AS user_id, list(DISTINCT subscription_channel ORDER BY subscription_channel) AS channels,
       count(DISTINCT subscription_channel) AS channel_count
FROM raw WHERE event_type = 'subscription' AND subscriber IS NOT NULL AND subscription_channel IS NOT NULL
GROUP BY subscriber"""

CONTACT_EDGES_SQL = "WITH " + RAW + SOCIAL.replace(",\nchans AS", ",\nchans_ AS", 1) + """
SELECT u1, u2 FROM contacts"""

CONTACT_DEGREE_SQL = "WITH " + RAW + """,
dm AS (SELECT message_id, message_from AS src, message_to AS dst FROM raw
       WHERE event_type = 'message' AND message_from IS NOT NULL AND message_to IS NOT NULL),
counted AS (SELECT DISTINCT ON (message_id) message_id, src, dst FROM
              (SELECT * FROM dm WHERE message_id IS NOT NULL ORDER BY message_id, src, dst)
            UNION ALL SELECT message_id, src, dst FROM dm WHERE message_id IS NULL),
ends AS (SELECT src AS u, dst AS other, 1 AS s, 0 AS r FROM counted
         UNION ALL SELECT dst, src, 0, 1 FROM counted)
SELECT CAST(u AS VARCHAR) AS user_id, count(DISTINCT other) FILTER (WHERE other <> u) AS contacts,
       CAST(sum(s) AS BIGINT) AS sent, CAST(sum(r) AS BIGINT) AS received
FROM ends GROUP BY u"""

CONTACT_COMPONENTS_SQL = "WITH RECURSIVE " + RAW.replace("raw AS (", "raw AS MATERIALIZED (", 1) + """,
e AS (SELECT DISTINCT message_from AS a, message_to AS b FROM raw
      WHERE event_type = 'message' AND message_from IS NOT NULL AND message_to IS NOT NULL),
arcs AS (SELECT a AS v, b AS w FROM e UNION SELECT b, a FROM e),
reach(v, w) AS (
  SELECT v, v FROM arcs
  UNION
  SELECT r.v, a.w FROM reach r JOIN arcs a ON a.v = r.w
)
SELECT v AS user_id, min(w) AS component_id,
       count(*) OVER (PARTITION BY min(w)) AS component_size
FROM reach GROUP BY v"""

NEARBY_PAIRS_SQL = MESSAGES + LAST_LOCATION + SOCIAL + pairs() + """
SELECT user_left, user_right, zone_id, distance_km FROM near"""

SHARED_CHANNEL_PAIRS_SQL = MESSAGES + LAST_LOCATION + SOCIAL + pairs() + """
SELECT user_left, user_right, zone_id, shared_channels FROM shared"""

UNCONTACTED_NEARBY_PAIRS_SQL = MESSAGES + LAST_LOCATION + SOCIAL + pairs() + """
SELECT user_left, user_right, zone_id, city_timezone FROM recs"""

FRIEND_RECOMMENDATION_MART_SQL = MESSAGES + LAST_LOCATION + SOCIAL + pairs() + f"""
SELECT user_left, user_right, {_AS_OF} AT TIME ZONE 'UTC' AS processed_dttm, zone_id,
       timezone(coalesce(city_timezone, 'UTC'), {_AS_OF} AT TIME ZONE 'UTC') AS local_time
FROM recs"""

FRIEND_RECOMMENDATIONS_CROSS_ZONE_SQL = MESSAGES + LAST_LOCATION + SOCIAL + pairs(same_zone=False) + f"""
SELECT user_left, user_right, {_AS_OF} AT TIME ZONE 'UTC' AS processed_dttm, zone_id,
       timezone(coalesce(city_timezone, 'UTC'), {_AS_OF} AT TIME ZONE 'UTC') AS local_time
FROM recs"""

_SIDES = """,
sides AS (SELECT user_left AS user_id, user_right AS partner_id, zone_id, distance_km FROM recs
          UNION ALL SELECT user_right, user_left, zone_id, distance_km FROM recs)"""

RECOMMENDATIONS_PER_USER_SQL = MESSAGES + LAST_LOCATION + SOCIAL + pairs() + _SIDES + """
SELECT user_id, count(*) AS recommendations, min(zone_id) AS zone_id FROM sides GROUP BY user_id"""

RECOMMENDATIONS_BY_ZONE_SQL = MESSAGES + LAST_LOCATION + SOCIAL + pairs() + _SIDES + """
SELECT zone_id, (SELECT count(*) FROM recs r WHERE r.zone_id = s.zone_id) AS pairs, count(DISTINCT user_id) AS users
FROM sides s GROUP BY zone_id"""

NEAREST_RECOMMENDATIONS_PER_USER_SQL = MESSAGES + LAST_LOCATION + SOCIAL + pairs() + _SIDES + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, partner_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY distance_km, partner_id) AS rank FROM sides
) WHERE rank <= 5"""

# The recommendations of a log that ends at the cutoff, then the direct messages after it.
_CUTOFF = "(SELECT max(date) - 180 FROM social_events)"
_PAST = RAW.replace("FROM social_events", f"FROM social_events WHERE date <= {_CUTOFF}")

FRIEND_RECOMMENDATION_BACKTEST_SQL = MESSAGES.replace(RAW, _PAST) + LAST_LOCATION + SOCIAL + pairs() + f""",
later AS (
  SELECT DISTINCT CAST(event.message_from AS VARCHAR) AS u, CAST(event.message_to AS VARCHAR) AS v FROM social_events
  WHERE event_type = 'message' AND date > {_CUTOFF}
),
known AS (
  SELECT n.zone_id, s.user_left IS NOT NULL AS rec,
         EXISTS (SELECT 1 FROM later WHERE (u = n.user_left AND v = n.user_right) OR (u = n.user_right AND v = n.user_left)) AS wrote
  FROM near n LEFT JOIN shared s USING (user_left, user_right)
  WHERE NOT EXISTS (SELECT 1 FROM contacts c WHERE c.u1 = n.user_left AND c.u2 = n.user_right)
)
SELECT zone_id, count(*) FILTER (WHERE rec) AS recommended, count(*) FILTER (WHERE rec AND wrote) AS recommended_contacted,
       count(*) FILTER (WHERE NOT rec) AS others, count(*) FILTER (WHERE NOT rec AND wrote) AS others_contacted
FROM known GROUP BY zone_id"""

SIMILAR_CHANNELS_SQL = f"""WITH {RAW},
subs AS MATERIALIZED (SELECT DISTINCT subscription_channel AS c, subscriber AS u FROM raw
  WHERE event_type = 'subscription' AND subscriber IS NOT NULL AND subscription_channel IS NOT NULL),
sizes AS (SELECT c, count(*) AS n FROM subs GROUP BY c),
shared AS (SELECT a.c AS l, b.c AS r, count(*) AS k FROM subs a JOIN subs b ON a.u = b.u AND a.c < b.c GROUP BY a.c, b.c)
SELECT l AS channel_left, r AS channel_right, a.n AS subscribers_left, b.n AS subscribers_right, k AS common_subscribers, k / (a.n + b.n - k) AS similarity
FROM shared JOIN sizes a ON a.c = l JOIN sizes b ON b.c = r
WHERE k / (a.n + b.n - k) >= 0.2"""
