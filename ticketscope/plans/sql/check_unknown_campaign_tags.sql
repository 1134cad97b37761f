SELECT utm_campaign, count(*) AS "rows", count(DISTINCT session_id) AS sessions
FROM curated_clickstream
WHERE utm_campaign IS NOT NULL AND utm_campaign NOT IN (SELECT utm_campaign FROM curated_campaigns)
GROUP BY utm_campaign
