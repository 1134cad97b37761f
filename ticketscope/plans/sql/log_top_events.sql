SELECT dt, event_id,
  count(*) FILTER (WHERE event_type = 'view_event_detail') AS detail_views,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  sum(CASE WHEN event_type = 'purchase' THEN amount::DECIMAL(30,8) ELSE 0 END)::DOUBLE AS revenue_total
FROM click_log
WHERE source = 'client' AND event_id IS NOT NULL
GROUP BY dt, event_id
ORDER BY revenue_total DESC, detail_views DESC
