SELECT dt, sum(n - 1)::BIGINT AS extra_copies
FROM (
  SELECT student_id, "timestamp", dt, session_id, event_type, source, page, ip, user_agent, action, element_id,
         event_id, utm_campaign, referrer, amount, request_path, method, status_code, latency_ms, query,
         count(*) AS n
  FROM click_log
  GROUP BY ALL
) AS lines
WHERE n > 1
GROUP BY dt
