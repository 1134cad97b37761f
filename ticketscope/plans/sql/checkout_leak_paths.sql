SELECT dt, from_page, to_page, count(*) AS transitions
FROM (
  SELECT c.dt,
    lag(c.page) OVER (PARTITION BY c.dt, c.session_id ORDER BY c.timestamp_ts, c.page) AS from_page,
    c.page AS to_page
  FROM curated_clickstream AS c
  JOIN (
    SELECT dt, session_id FROM (
      SELECT dt, session_id,
        min(CASE WHEN event_type = 'begin_checkout' THEN timestamp_ts END) AS ck,
        max(CASE WHEN event_type = 'purchase' THEN timestamp_ts END) AS pu
      FROM curated_clickstream WHERE session_id IS NOT NULL
      GROUP BY dt, session_id
    ) AS s
    WHERE ck IS NOT NULL AND NOT (pu IS NOT NULL AND pu >= ck)
  ) AS a ON a.dt = c.dt AND a.session_id = c.session_id
  WHERE c.source = 'client' AND c.session_id IS NOT NULL
) AS steps
WHERE from_page IS NOT NULL
GROUP BY dt, from_page, to_page
