SELECT dt, ip, page,
  count(*) AS requests,
  count(*) FILTER (WHERE status_code >= 400) AS errors,
  count(DISTINCT session_id) AS sessions,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM click_log
GROUP BY dt, ip, page
HAVING count(*) >= 80
    OR count(*) FILTER (WHERE status_code >= 400) >= 8
    OR (count(*) >= 50 AND count(*) FILTER (WHERE event_type = 'purchase') = 0)
ORDER BY requests DESC, errors DESC
