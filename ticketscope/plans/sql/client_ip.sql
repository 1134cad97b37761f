SELECT request_id,
  CASE WHEN x_forwarded_for IS NOT NULL AND x_forwarded_for <> ''
       THEN regexp_replace(split_part(x_forwarded_for, ',', 1), '^\s+|\s+$', '', 'g')
       ELSE coalesce(peer_ip, 'unknown') END AS client_ip
FROM collector_requests
