SELECT session_id, timestamp_ts, referrer, utm_campaign,
  CASE WHEN session_id IS NULL THEN referrer
       ELSE first_value(referrer IGNORE NULLS) OVER w END AS first_referrer,
  CASE WHEN session_id IS NULL THEN CASE WHEN utm_campaign IS NOT NULL THEN timestamp_ts END
       ELSE min(CASE WHEN utm_campaign IS NOT NULL THEN timestamp_ts END) OVER (
              PARTITION BY session_id ORDER BY timestamp_ts
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS first_seen_ts
FROM curated_clickstream
WINDOW w AS (PARTITION BY session_id ORDER BY timestamp_ts, referrer NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
