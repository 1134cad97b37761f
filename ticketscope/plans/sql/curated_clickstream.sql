-- Curated clickstream of tenant tn-0417 (shared fragment).
SELECT
  student_id,
  "timestamp",
  coalesce(dt, strftime(timezone('UTC', ts), '%Y-%m-%d')) AS dt,
  session_id,
  coalesce(event_type, 'unknown') AS event_type,
  coalesce(source, 'unknown') AS source,
  coalesce(page, '/unknown') AS page,
  ip,
  user_agent,
  action,
  element_id,
  TRY_CAST(event_id AS INTEGER) AS event_id,
  CASE WHEN trim(utm_campaign) = '' THEN NULL ELSE utm_campaign END AS utm_campaign,
  referrer,
  amount,
  request_path,
  method,
  TRY_CAST(status_code AS INTEGER) AS status_code,
  latency_ms,
  query,
  timezone('UTC', ts) AS timestamp_ts
FROM (
  SELECT *,
    CASE WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
      THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp" ELSE "timestamp" || '+00:00' END AS TIMESTAMPTZ)
    END AS ts
  FROM click_log
  WHERE student_id = 'tn-0417'
) AS parsed
WHERE ts IS NOT NULL
