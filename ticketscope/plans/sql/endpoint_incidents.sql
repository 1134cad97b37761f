WITH served AS (
  SELECT request_path, date_trunc('hour', timestamp_ts) AS hour, status_code, latency_ms
  FROM curated_clickstream WHERE source = 'server' AND request_path IS NOT NULL
),
hourly AS (
  SELECT request_path, hour, count(*) AS n, count(*) FILTER (WHERE status_code >= 400) AS errors,
    list_sort(list(latency_ms) FILTER (WHERE latency_ms IS NOT NULL AND NOT isnan(latency_ms))) AS latencies
  FROM served GROUP BY request_path, hour
),
series AS (
  SELECT request_path, hour, 'error_rate' AS metric, errors / n AS value, errors >= 8 AS enough FROM hourly
  UNION ALL
  SELECT request_path, hour, 'p95_latency_ms', latencies[(95 * len(latencies) + 99) // 100], n >= 50 FROM hourly
),
usual AS (
  SELECT a.request_path, a.metric, a.hour, any_value(a.value) AS value, any_value(a.enough) AS enough,
    list_sort(list(b.value)) AS earlier
  FROM series a JOIN series b ON a.request_path = b.request_path AND a.metric = b.metric
    AND b.value IS NOT NULL AND b.hour < a.hour AND b.hour >= a.hour - INTERVAL 24 HOUR
  GROUP BY a.request_path, a.metric, a.hour
),
spikes AS (
  SELECT *, earlier[(len(earlier) + 1) // 2] AS baseline FROM usual
  WHERE enough AND value > 2 * earlier[(len(earlier) + 1) // 2]
),
runs AS (
  SELECT *, hour - to_hours(row_number() OVER (PARTITION BY request_path, metric ORDER BY hour)) AS run FROM spikes
)
SELECT request_path, metric, min(hour) AS start_hour, max(hour) AS end_hour, max(value) AS peak, arg_min(baseline, hour) AS baseline
FROM runs GROUP BY request_path, metric, run
