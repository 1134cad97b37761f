SELECT event_id, name, detail_views, purchases, revenue,
  (dense_rank() OVER (ORDER BY revenue DESC))::INTEGER AS revenue_rank
FROM (
  SELECT
    coalesce(v.event_id, s.event_id) AS event_id,
    c.name,
    coalesce(v.detail_views, 0) AS detail_views,
    coalesce(s.purchases, 0) AS purchases,
    coalesce(round(s.revenue, 2)::DOUBLE, 0.0) AS revenue
  FROM (
    SELECT event_id, count(*) AS detail_views FROM curated_clickstream
    WHERE event_type = 'view_event_detail' AND event_id IS NOT NULL GROUP BY event_id
  ) AS v
  FULL OUTER JOIN (
    SELECT event_id, count(*) AS purchases, sum(amount::DECIMAL(30,8)) AS revenue
    FROM curated_transactions WHERE event_id IS NOT NULL GROUP BY event_id
  ) AS s ON v.event_id = s.event_id
  LEFT JOIN curated_catalog AS c ON c.event_id = coalesce(v.event_id, s.event_id)
) AS t
