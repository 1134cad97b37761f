SELECT request_id, path, q AS query,
  CASE WHEN u IS NULL THEN NULL
       ELSE coalesce(try(url_decode(replace(CASE WHEN strpos(u, '=') > 0 THEN substr(u, strpos(u, '=') + 1) ELSE '' END, '+', ' '))),
                     replace(CASE WHEN strpos(u, '=') > 0 THEN substr(u, strpos(u, '=') + 1) ELSE '' END, '+', ' ')) END AS utm_campaign,
  CASE WHEN i IS NULL THEN NULL
       ELSE coalesce(try(url_decode(replace(CASE WHEN strpos(i, '=') > 0 THEN substr(i, strpos(i, '=') + 1) ELSE '' END, '+', ' '))),
                     replace(CASE WHEN strpos(i, '=') > 0 THEN substr(i, strpos(i, '=') + 1) ELSE '' END, '+', ' ')) END AS id
FROM (
  SELECT request_id, path, q,
    list_filter(string_split(q, '&'), lambda x: split_part(x, '=', 1) = 'utm_campaign')[1] AS u,
    list_filter(string_split(q, '&'), lambda x: split_part(x, '=', 1) = 'id')[1] AS i
  FROM (SELECT request_id, path, coalesce(query_string, '') AS q FROM collector_requests) AS r
) AS p
