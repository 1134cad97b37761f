SELECT 'clickstream' AS table_name, count(*) AS "rows" FROM curated_clickstream
UNION ALL SELECT 'events', count(*) FROM curated_catalog
UNION ALL SELECT 'campaigns', count(*) FROM curated_campaigns
UNION ALL SELECT 'transactions', count(*) FROM curated_transactions
