-- Curated transactions (shared fragment): valid rows, one per transaction_id.
SELECT transaction_id, timestamp_ts, dt, session_id, event_id, quantity, amount, payment_method, utm_campaign, created_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY timestamp_ts NULLS FIRST, dt NULLS FIRST, session_id NULLS FIRST, event_id NULLS FIRST,
             quantity NULLS FIRST, amount NULLS FIRST, payment_method NULLS FIRST, utm_campaign NULLS FIRST,
             created_at NULLS FIRST) AS pick
  FROM valid_transactions
) AS ranked
WHERE pick = 1
