SELECT
  r.dt, 'ip_page' AS dimension, r.ip, r.page, r.requests, r.errors, r.purchases,
  (r.requests >= 120 OR r.errors >= 8 OR (r.requests >= 80 AND coalesce(a.any_without, true))) AS is_anomaly,
  CASE WHEN r.requests >= 120 THEN 'high_request_volume'
       WHEN r.errors >= 8 THEN 'high_error_volume'
       WHEN r.requests >= 80 AND coalesce(a.any_without, true) THEN 'high_requests_without_transactions'
       ELSE 'normal' END AS reason
FROM (
  SELECT dt, ip, page, count(*) AS requests,
    count(*) FILTER (WHERE status_code >= 400) AS errors,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM curated_clickstream GROUP BY dt, ip, page
) AS r
LEFT JOIN (
  SELECT s.dt, s.ip, bool_or(t.session_id IS NULL) AS any_without
  FROM (SELECT DISTINCT dt, ip, session_id FROM curated_clickstream WHERE ip IS NOT NULL) AS s
  LEFT JOIN (SELECT DISTINCT dt, session_id FROM curated_transactions WHERE session_id IS NOT NULL) AS t
    ON s.dt = t.dt AND s.session_id = t.session_id
  GROUP BY s.dt, s.ip
) AS a ON r.dt = a.dt AND r.ip = a.ip
