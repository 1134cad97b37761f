SELECT dt, event_id, count(*) AS viewing_sessions,
  count(*) FILTER (WHERE b IS NOT NULL AND b >= v) AS buying_sessions,
  ((20000 * count(*) FILTER (WHERE b IS NOT NULL AND b >= v) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS conversion_rate
FROM (
  SELECT dt, event_id, session_id,
    min(CASE WHEN event_type = 'view_event_detail' THEN timestamp_ts END) AS v,
    max(CASE WHEN event_type = 'purchase' THEN timestamp_ts END) AS b
  FROM curated_clickstream
  WHERE session_id IS NOT NULL AND event_id IS NOT NULL
  GROUP BY dt, event_id, session_id
) AS s
WHERE v IS NOT NULL
GROUP BY dt, event_id
