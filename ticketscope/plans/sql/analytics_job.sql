SELECT 'funnel_daily' AS table_name, count(*) AS "rows" FROM funnel_daily
UNION ALL SELECT 'event_rank', count(*) FROM event_rank
UNION ALL SELECT 'anomalies', count(*) FROM anomalies
