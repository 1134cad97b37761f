SELECT session_id, timestamp_ts, event_type, page, utm_campaign,
  CASE WHEN session_id IS NULL THEN utm_campaign
       ELSE last_value(utm_campaign IGNORE NULLS) OVER (
              PARTITION BY session_id ORDER BY timestamp_ts, utm_campaign NULLS FIRST
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS current_campaign
FROM curated_clickstream
