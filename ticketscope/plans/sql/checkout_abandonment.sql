SELECT dt, count(*) AS checkout_sessions,
  count(*) FILTER (WHERE p IS NOT NULL AND p >= c) AS converted_sessions,
  count(*) - count(*) FILTER (WHERE p IS NOT NULL AND p >= c) AS abandoned_sessions,
  ((20000 * (count(*) - count(*) FILTER (WHERE p IS NOT NULL AND p >= c)) + count(*)) // (2 * count(*)))::DOUBLE / 10000
    AS abandonment_rate
FROM (
  SELECT dt, session_id,
    min(CASE WHEN event_type = 'begin_checkout' THEN timestamp_ts END) AS c,
    max(CASE WHEN event_type = 'purchase' THEN timestamp_ts END) AS p
  FROM curated_clickstream WHERE session_id IS NOT NULL
  GROUP BY dt, session_id
) AS s
WHERE c IS NOT NULL
GROUP BY dt
