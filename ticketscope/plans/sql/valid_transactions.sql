-- Valid transactions rows before one row per key is kept (shared fragment).
SELECT * FROM (
    SELECT
      transaction_id,
      timezone('UTC', ts) AS timestamp_ts,
      coalesce(dt, strftime(timezone('UTC', ts), '%Y-%m-%d')) AS dt,
      session_id,
      CASE WHEN regexp_matches(trim(event_id), '^[+-]?[0-9]+(\.[0-9]*)?$')
        THEN TRY_CAST(regexp_extract(trim(event_id), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS event_id,
      CASE WHEN regexp_matches(trim(quantity), '^[+-]?[0-9]+(\.[0-9]*)?$')
        THEN TRY_CAST(regexp_extract(trim(quantity), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS quantity,
      CASE WHEN regexp_matches(trim(amount), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             OR regexp_matches(trim(amount), '(?i)^[+-]?(nan|inf|infinity)$')
        THEN TRY_CAST(trim(amount) AS DOUBLE) END AS amount,
      payment_method,
      utm_campaign,
      created_at
    FROM (
      SELECT
        nullif(transaction_id, '') AS transaction_id, nullif("timestamp", '') AS "timestamp", nullif(dt, '') AS dt,
        nullif(session_id, '') AS session_id, nullif(event_id, '') AS event_id, nullif(quantity, '') AS quantity,
        nullif(amount, '') AS amount, nullif(payment_method, '') AS payment_method,
        nullif(utm_campaign, '') AS utm_campaign, nullif(created_at, '') AS created_at,
        CASE WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
          THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp" ELSE "timestamp" || '+00:00' END AS TIMESTAMPTZ)
        END AS ts
      FROM ticket_transactions
    ) AS raw
) AS typed
WHERE transaction_id IS NOT NULL AND trim(transaction_id) <> ''
    AND timestamp_ts IS NOT NULL
    AND event_id IS NOT NULL
    AND quantity BETWEEN 1 AND 10
    AND amount BETWEEN 1 AND 5000 AND NOT isnan(amount)
