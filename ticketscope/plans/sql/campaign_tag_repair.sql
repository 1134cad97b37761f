WITH known AS (
  SELECT utm_campaign AS tag, lower(regexp_replace(utm_campaign, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS plain FROM curated_campaigns
),
asked AS (
  SELECT *, lower(regexp_replace(utm_campaign, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS plain FROM check_unknown_campaign_tags
),
near AS (
  SELECT a.utm_campaign, k.tag, levenshtein(a.plain, k.plain) AS edits
  FROM asked a JOIN known k ON a.plain <> ''
),
best AS (
  SELECT utm_campaign, edits, min(tag) AS tag, count(*) AS n FROM near
  WHERE edits = (SELECT min(edits) FROM near x WHERE x.utm_campaign = near.utm_campaign)
  GROUP BY utm_campaign, edits
)
SELECT a.utm_campaign, a."rows", a.sessions, b.tag AS suggested_campaign, b.edits
FROM asked a LEFT JOIN best b ON a.utm_campaign = b.utm_campaign AND b.edits <= 2 AND b.n = 1
