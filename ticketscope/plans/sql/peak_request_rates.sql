WITH requests AS (
  SELECT ip, timestamp_ts FROM curated_clickstream WHERE source = 'server' AND ip <> 'unknown'
),
held AS (
  SELECT a.ip, a.timestamp_ts AS start, count(*) AS n
  FROM (SELECT DISTINCT * FROM requests) a JOIN requests b
    ON a.ip = b.ip AND b.timestamp_ts >= a.timestamp_ts AND b.timestamp_ts < a.timestamp_ts + INTERVAL 60 SECOND
  GROUP BY a.ip, a.timestamp_ts
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY n DESC, start) AS place FROM held
)
SELECT ip, (SELECT count(*) FROM requests q WHERE q.ip = ranked.ip) AS requests, n AS peak_requests, start AS peak_start
FROM ranked WHERE place = 1
