WITH views AS (
  SELECT DISTINCT session_id, event_id FROM curated_clickstream
  WHERE event_type = 'view_event_detail' AND session_id IS NOT NULL AND event_id IS NOT NULL
),
each AS (SELECT event_id, count(*) AS n FROM views GROUP BY event_id),
both_shows AS (
  SELECT x.event_id AS a, y.event_id AS b, count(*) AS n
  FROM views x JOIN views y ON x.session_id = y.session_id AND x.event_id < y.event_id GROUP BY x.event_id, y.event_id
)
SELECT a AS event_id_a, b AS event_id_b, ea.n AS sessions_a, eb.n AS sessions_b, p.n AS sessions_both,
  p.n * (SELECT count(DISTINCT session_id) FROM views) / (ea.n * eb.n) AS lift
FROM both_shows p JOIN each ea ON ea.event_id = p.a JOIN each eb ON eb.event_id = p.b
