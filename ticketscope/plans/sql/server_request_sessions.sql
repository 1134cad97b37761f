WITH requests AS (
  SELECT *, row_number() OVER () AS n FROM curated_clickstream WHERE source = 'server'
),
active AS (
  SELECT ip, user_agent, timestamp_ts AS seen_at, min(session_id) AS seen
  FROM curated_clickstream
  WHERE source = 'client' AND session_id IS NOT NULL AND ip <> 'unknown'
  GROUP BY ip, user_agent, timestamp_ts
),
found AS (
  SELECT r.n, arg_max(a.seen, a.seen_at) AS seen
  FROM requests r JOIN active a ON a.ip = r.ip AND a.user_agent = r.user_agent
    AND a.seen_at BETWEEN r.timestamp_ts - INTERVAL 30 MINUTE AND r.timestamp_ts
  GROUP BY r.n
)
SELECT timestamp_ts, ip, user_agent, request_path, status_code, latency_ms,
  coalesce(session_id, seen) AS session_id,
  CASE WHEN session_id IS NOT NULL THEN 'logged' WHEN seen IS NOT NULL THEN 'inferred' ELSE 'none' END AS match
FROM requests LEFT JOIN found USING (n)
