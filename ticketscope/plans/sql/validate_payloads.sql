SELECT request_id,
  CASE WHEN NOT coalesce(json_valid(body), false) THEN false
       WHEN json_type(body) <> 'OBJECT' THEN false
       ELSE coalesce(
    (json_type(body, '$.event_id') IS NULL OR json_type(body, '$.event_id') IN ('NULL', 'UBIGINT', 'BIGINT')
         OR (json_type(body, '$.event_id') = 'DOUBLE' AND TRY_CAST(json_extract(body, '$.event_id') AS DOUBLE) = floor(TRY_CAST(json_extract(body, '$.event_id') AS DOUBLE)))
         OR (json_type(body, '$.event_id') = 'VARCHAR' AND regexp_matches(json_extract_string(body, '$.event_id'), '^[+-]?[0-9]+$')))
    AND (json_type(body, '$.amount') IS NULL OR json_type(body, '$.amount') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
         OR (json_type(body, '$.amount') = 'VARCHAR' AND regexp_matches(json_extract_string(body, '$.amount'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')))
    AND coalesce(json_type(body, '$.student_id'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(body, '$.timestamp'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(body, '$.dt'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(body, '$.session_id'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(body, '$.event_type'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(body, '$.source'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(body, '$.page'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(body, '$.action'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(body, '$.element_id'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(body, '$.utm_campaign'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(body, '$.referrer'), 'NULL') IN ('NULL', 'VARCHAR'),
  false) END AS is_valid
FROM collector_requests
WHERE method = 'POST' AND path = '/track'
