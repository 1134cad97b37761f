SELECT * FROM curated_clickstream
WHERE timestamp_ts >= TIMESTAMP '2026-03-18 00:00:00' AND timestamp_ts < TIMESTAMP '2026-04-01 00:00:00'
