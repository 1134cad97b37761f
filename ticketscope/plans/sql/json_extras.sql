SELECT request_id,
  map_from_entries(list_transform(
    list_filter(json_keys(body), lambda k: NOT list_contains(
      ['student_id', 'timestamp', 'dt', 'session_id', 'event_type', 'source', 'page', 'action', 'element_id',
       'event_id', 'utm_campaign', 'referrer', 'amount'], k)),
    lambda k: {'key': k,
               'value': CASE WHEN json_type(body, '$."' || k || '"') = 'VARCHAR'
                             THEN json_extract_string(body, '$."' || k || '"')
                             ELSE CAST(json_extract(body, '$."' || k || '"') AS VARCHAR) END})) AS extras
FROM (
  SELECT * FROM (SELECT * FROM collector_requests WHERE coalesce(json_valid(body), false)) AS v
  WHERE json_type(body) = 'OBJECT'
) AS objects
