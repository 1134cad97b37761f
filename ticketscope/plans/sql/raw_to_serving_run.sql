SELECT * FROM curation_job
UNION ALL
SELECT * FROM analytics_job
