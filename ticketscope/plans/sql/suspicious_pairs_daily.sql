SELECT dt,
  count(*) FILTER (WHERE is_anomaly) AS suspicious_pairs,
  count(*) FILTER (WHERE reason = 'high_request_volume') AS high_request_volume,
  count(*) FILTER (WHERE reason = 'high_error_volume') AS high_error_volume,
  count(*) FILTER (WHERE reason = 'high_requests_without_transactions') AS high_requests_without_transactions
FROM anomalies_keyed
GROUP BY dt
