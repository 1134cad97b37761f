SELECT dt, strftime(timestamp_ts, '%Y-%m-%d') AS utc_day, count(*) AS "rows"
FROM curated_clickstream
WHERE dt <> strftime(timestamp_ts, '%Y-%m-%d')
GROUP BY dt, strftime(timestamp_ts, '%Y-%m-%d')
