SELECT 'clickstream' AS fact, event_id, count(*) AS "rows"
FROM curated_clickstream
WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM curated_catalog)
GROUP BY event_id
UNION ALL
SELECT 'transactions' AS fact, event_id, count(*) AS "rows"
FROM curated_transactions
WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM curated_catalog)
GROUP BY event_id
