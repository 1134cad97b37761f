SELECT p.request_id,
  CASE WHEN coalesce(json_extract_string(p.body, '$.student_id'), '') <> '' THEN json_extract_string(p.body, '$.student_id')
       ELSE p.server_tenant END AS student_id,
  c."timestamp",
  CASE WHEN coalesce(json_extract_string(p.body, '$.dt'), '') <> '' THEN json_extract_string(p.body, '$.dt')
       ELSE CAST(c.day_of_timestamp AS VARCHAR) END AS dt,
  json_extract_string(p.body, '$.session_id') AS session_id,
  json_extract_string(p.body, '$.event_type') AS event_type,
  'client' AS source,
  CASE WHEN coalesce(json_extract_string(p.body, '$.page'), '') <> '' THEN json_extract_string(p.body, '$.page')
       WHEN coalesce(p.referer, '') <> '' THEN p.referer
       ELSE p.path END AS page,
  json_extract_string(p.body, '$.action') AS action,
  json_extract_string(p.body, '$.element_id') AS element_id,
  CASE json_type(p.body, '$.event_id')
       WHEN 'VARCHAR' THEN TRY_CAST(json_extract_string(p.body, '$.event_id') AS BIGINT)
       WHEN 'DOUBLE' THEN TRY_CAST(TRY_CAST(json_extract_string(p.body, '$.event_id') AS DOUBLE) AS BIGINT)
       ELSE TRY_CAST(json_extract_string(p.body, '$.event_id') AS BIGINT) END AS event_id,
  json_extract_string(p.body, '$.utm_campaign') AS utm_campaign,
  json_extract_string(p.body, '$.referrer') AS referrer,
  TRY_CAST(json_extract_string(p.body, '$.amount') AS DOUBLE) AS amount,
  CASE WHEN p.x_forwarded_for IS NOT NULL AND p.x_forwarded_for <> ''
       THEN regexp_replace(split_part(p.x_forwarded_for, ',', 1), '^\s+|\s+$', '', 'g')
       ELSE coalesce(p.peer_ip, 'unknown') END AS ip,
  p.user_agent
FROM tracking_posts AS p
JOIN validate_payloads AS v ON v.request_id = p.request_id AND v.is_valid
JOIN (
  SELECT t.request_id, t."timestamp",
    CASE
      WHEN regexp_matches(t."timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}(:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$')
       AND TRY_CAST(substr(t."timestamp", 1, 10) AS DATE) IS NOT NULL
       AND (length(t."timestamp") <= 10 OR TRY_CAST(
             regexp_replace(regexp_replace(regexp_replace(replace(t."timestamp", ',', '.'), '([+-][0-9]{2})([0-9]{2})$', '\1:\2'),
                                           '([+-][0-9]{2})$', '\1:00'), 'Z$', '+00:00') AS TIMESTAMPTZ) IS NOT NULL)
      THEN TRY_CAST(substr(t."timestamp", 1, 10) AS DATE)
      ELSE CAST(timezone('UTC', t.received_at) AS DATE)
    END AS day_of_timestamp
  FROM (
    SELECT request_id, received_at,
      CASE WHEN coalesce(json_extract_string(body, '$.timestamp'), '') <> '' THEN json_extract_string(body, '$.timestamp')
           ELSE strftime(timezone('UTC', received_at), '%Y-%m-%dT%H:%M:%S')
                || CASE WHEN epoch_us(received_at) % 1000000 <> 0
                        THEN '.' || lpad(CAST(epoch_us(received_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
                || '+00:00' END AS "timestamp"
    FROM tracking_posts
  ) AS t
) AS c ON c.request_id = p.request_id
