-- Tracking posts with their payload's timestamp text and local day (shared fragment).
SELECT *,
  CASE
    WHEN ts_text IS NOT NULL
     AND regexp_matches(ts_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}(:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$')
     AND TRY_CAST(substr(ts_text, 1, 10) AS DATE) IS NOT NULL
     AND (length(ts_text) <= 10 OR TRY_CAST(
           regexp_replace(regexp_replace(regexp_replace(replace(ts_text, ',', '.'), '([+-][0-9]{2})([0-9]{2})$', '\1:\2'),
                                         '([+-][0-9]{2})$', '\1:00'), 'Z$', '+00:00') AS TIMESTAMPTZ) IS NOT NULL)
    THEN TRY_CAST(substr(ts_text, 1, 10) AS DATE)
    ELSE CAST(timezone('UTC', received_at) AS DATE)
  END AS local_day
FROM (
  SELECT *,
    CASE WHEN json_type(body, '$.timestamp') = 'VARCHAR' THEN json_extract_string(body, '$.timestamp') END AS ts_text
  FROM (
    SELECT * FROM collector_requests
    WHERE method = 'POST' AND path = '/track' AND coalesce(json_valid(body), false)
  ) AS posts
  WHERE json_type(body) = 'OBJECT'
) AS parsed
