SELECT transaction_id, "timestamp", CASE WHEN ts IS NULL THEN 'unparseable' ELSE 'out_of_period' END AS problem
FROM (
  SELECT transaction_id, "timestamp",
    CASE WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
      THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp" ELSE "timestamp" || '+00:00' END AS TIMESTAMPTZ)
    END AS ts
  FROM ticket_transactions
) AS parsed
WHERE ts IS NULL OR CAST(timezone('UTC', ts) AS DATE) NOT BETWEEN DATE '2026-03-02' AND DATE '2026-03-31'
