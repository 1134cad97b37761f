SELECT student_id, "timestamp", dt, session_id, event_type, source, page, ip, user_agent, action, element_id,
  event_id, utm_campaign, referrer, amount,
  CAST(NULL AS VARCHAR) AS request_path, CAST(NULL AS VARCHAR) AS method, CAST(NULL AS INTEGER) AS status_code,
  CAST(NULL AS DOUBLE) AS latency_ms, CAST(NULL AS VARCHAR) AS query
FROM normalize_client_rows
UNION ALL
SELECT student_id, "timestamp", dt, session_id, event_type, source, page, ip, user_agent,
  CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
  CAST(NULL AS DOUBLE), request_path, method, status_code, latency_ms, query
FROM server_request_rows
