SELECT
  coalesce(c.utm_campaign, 'direct') AS utm_campaign,
  CASE WHEN c.utm_campaign IS NULL THEN 'direct' ELSE k.channel END AS channel,
  c.sessions, c.purchase_sessions, c.purchases, c.revenue
FROM (
  SELECT utm_campaign,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT CASE WHEN event_type = 'purchase' THEN session_id END) AS purchase_sessions,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
    coalesce(round(sum(CASE WHEN event_type = 'purchase' THEN amount::DECIMAL(30,8) END), 2)::DOUBLE, 0.0) AS revenue
  FROM curated_clickstream
  WHERE source = 'client'
  GROUP BY utm_campaign
) AS c
LEFT JOIN curated_campaigns AS k ON c.utm_campaign = k.utm_campaign
