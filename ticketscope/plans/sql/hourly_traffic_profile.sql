SELECT CAST(hour(timestamp_ts) AS INTEGER) AS hour, source,
  count(*) AS lines,
  count(*) FILTER (WHERE status_code >= 400) AS errors,
  count(DISTINCT session_id) AS sessions
FROM curated_clickstream
GROUP BY hour(timestamp_ts), source
