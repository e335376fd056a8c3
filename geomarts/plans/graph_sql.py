"""Reference SQL (DuckDB) for the jobs in ``graph_jobs``."""

_ARCS = """sent AS (SELECT event.message_from AS a, event.message_to AS b FROM social_events WHERE event_type = 'message' AND event.message_from <> event.message_to),
arcs AS MATERIALIZED (SELECT a AS v, b AS w FROM sent UNION SELECT b, a FROM sent)"""

CONTACT_TRIANGLES_SQL = f"""WITH {_ARCS}
SELECT CAST(v AS VARCHAR) AS user_id, contacts, triangles, CASE WHEN contacts > 1 THEN triangles / (contacts * (contacts - 1) / 2) END AS clustering
FROM (SELECT v, count(*) AS contacts FROM arcs GROUP BY v)
LEFT JOIN (SELECT x.v, count(*) AS n FROM arcs x JOIN arcs y ON x.v = y.v AND x.w < y.w JOIN arcs z ON z.v = x.w AND z.w = y.w GROUP BY x.v) USING (v),
LATERAL (SELECT coalesce(n, 0) AS triangles)"""
