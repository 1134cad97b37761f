SELECT 'clickstream' AS table_name, (SELECT count(*) FROM click_log) AS rows_read,
  (SELECT count(*) FROM click_log) - (SELECT count(*) FROM curated_clickstream) AS rows_invalid,
  0::BIGINT AS rows_duplicate, (SELECT count(*) FROM curated_clickstream) AS rows_kept
UNION ALL
SELECT 'events', (SELECT count(*) FROM show_catalog),
  (SELECT count(*) FROM show_catalog) - (SELECT count(*) FROM valid_catalog),
  (SELECT count(*) FROM valid_catalog) - (SELECT count(*) FROM curated_catalog),
  (SELECT count(*) FROM curated_catalog)
UNION ALL
SELECT 'campaigns', (SELECT count(*) FROM ad_campaigns),
  (SELECT count(*) FROM ad_campaigns) - (SELECT count(*) FROM valid_campaigns),
  (SELECT count(*) FROM valid_campaigns) - (SELECT count(*) FROM curated_campaigns),
  (SELECT count(*) FROM curated_campaigns)
UNION ALL
SELECT 'transactions', (SELECT count(*) FROM ticket_transactions),
  (SELECT count(*) FROM ticket_transactions) - (SELECT count(*) FROM valid_transactions),
  (SELECT count(*) FROM valid_transactions) - (SELECT count(*) FROM curated_transactions),
  (SELECT count(*) FROM curated_transactions)
