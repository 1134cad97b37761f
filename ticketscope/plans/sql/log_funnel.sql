SELECT dt,
  count(DISTINCT session_id) AS sessions_total,
  count(DISTINCT CASE WHEN event_type = 'view_event_list' THEN session_id END) AS sessions_event_list,
  count(DISTINCT CASE WHEN event_type = 'view_event_detail' THEN session_id END) AS sessions_event_detail,
  count(DISTINCT CASE WHEN event_type = 'begin_checkout' THEN session_id END) AS sessions_begin_checkout,
  count(DISTINCT CASE WHEN event_type = 'purchase' THEN session_id END) AS sessions_purchase
FROM click_log
WHERE source = 'client'
GROUP BY dt
ORDER BY dt NULLS FIRST
