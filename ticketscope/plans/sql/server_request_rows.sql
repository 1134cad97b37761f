SELECT request_id,
  server_tenant AS student_id,
  strftime(timezone('UTC', received_at), '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN epoch_us(received_at) % 1000000 <> 0
            THEN '.' || lpad(CAST(epoch_us(received_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
    || '+00:00' AS "timestamp",
  strftime(timezone('UTC', received_at), '%Y-%m-%d') AS dt,
  CAST(NULL AS VARCHAR) AS session_id,
  'server' AS source,
  'server_request' AS event_type,
  path AS page,
  path AS request_path,
  method,
  coalesce(status_code, 500) AS status_code,
  (duration_us // 10 + CASE WHEN duration_us % 10 > 5 OR (duration_us % 10 = 5 AND (duration_us // 10) % 2 = 1) THEN 1 ELSE 0 END)::DOUBLE / 100 AS latency_ms,
  CASE WHEN x_forwarded_for IS NOT NULL AND x_forwarded_for <> ''
       THEN regexp_replace(split_part(x_forwarded_for, ',', 1), '^\s+|\s+$', '', 'g')
       ELSE coalesce(peer_ip, 'unknown') END AS ip,
  user_agent,
  coalesce(query_string, '') AS query
FROM collector_requests
