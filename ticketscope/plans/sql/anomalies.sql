SELECT
  r.dt, 'ip_page' AS dimension, r.ip, r.page, r.requests, r.errors, r.purchases,
  (r.requests >= 120 OR r.errors >= 8 OR (r.requests >= 80 AND coalesce(t.tx, 0) = 0)) AS is_anomaly,
  CASE WHEN r.requests >= 120 THEN 'high_request_volume'
       WHEN r.errors >= 8 THEN 'high_error_volume'
       WHEN r.requests >= 80 AND coalesce(t.tx, 0) = 0 THEN 'high_requests_without_transactions'
       ELSE 'normal' END AS reason
FROM (
  SELECT dt, ip, page, count(*) AS requests,
    count(*) FILTER (WHERE status_code >= 400) AS errors,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM curated_clickstream GROUP BY dt, ip, page
) AS r
LEFT JOIN (SELECT DISTINCT dt, ip, session_id FROM curated_clickstream) AS s
  ON r.dt = s.dt AND r.ip = s.ip
LEFT JOIN (SELECT dt, session_id, count(*) AS tx FROM curated_transactions GROUP BY dt, session_id) AS t
  ON s.dt = t.dt AND s.session_id = t.session_id
