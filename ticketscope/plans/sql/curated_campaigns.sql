-- Curated campaigns (shared fragment): valid rows, one per utm_campaign.
SELECT campaign_id, utm_campaign, channel, monthly_cost, start_dt, end_dt, created_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY utm_campaign
    ORDER BY campaign_id NULLS FIRST, channel NULLS FIRST, monthly_cost NULLS FIRST,
             start_dt NULLS FIRST, end_dt NULLS FIRST, created_at NULLS FIRST) AS pick
  FROM valid_campaigns
) AS ranked
WHERE pick = 1
