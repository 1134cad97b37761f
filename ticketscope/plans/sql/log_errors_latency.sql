SELECT dt, request_path,
  count(*) AS requests,
  count(*) FILTER (WHERE status_code >= 400) AS errors,
  avg(latency_ms::DECIMAL(30,8))::DOUBLE AS avg_latency_ms,
  quantile_disc(latency_ms, 0.95) AS p95_latency_ms
FROM click_log
WHERE source = 'server'
GROUP BY dt, request_path
ORDER BY dt DESC, errors DESC, p95_latency_ms DESC
