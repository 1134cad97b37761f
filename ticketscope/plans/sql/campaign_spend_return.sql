SELECT k.utm_campaign, k.channel, k.monthly_cost,
  coalesce(t.n, 0) AS transactions,
  coalesce(round(t.revenue, 2), 0)::DOUBLE AS revenue,
  CASE WHEN k.monthly_cost = 0 THEN NULL
       ELSE ((20000 * round(coalesce(round(t.revenue, 2), 0) * 100)::HUGEINT + round(k.monthly_cost * 100)::HUGEINT)
             // (2 * round(k.monthly_cost * 100)::HUGEINT))::DOUBLE / 10000 END AS revenue_to_cost
FROM curated_campaigns AS k
LEFT JOIN (
  SELECT utm_campaign, count(*) AS n, sum(amount::DECIMAL(30,8)) AS revenue
  FROM curated_transactions WHERE utm_campaign IS NOT NULL GROUP BY utm_campaign
) AS t ON k.utm_campaign = t.utm_campaign
