SELECT f.dt, f.session_id, f.flagged_lines, t.lines, t.purchases
FROM (
  SELECT c.dt, c.session_id, count(*) AS flagged_lines
  FROM click_log AS c
  JOIN log_suspected_bots AS b
    ON c.dt IS NOT DISTINCT FROM b.dt AND c.ip IS NOT DISTINCT FROM b.ip AND c.page IS NOT DISTINCT FROM b.page
  WHERE c.session_id IS NOT NULL
  GROUP BY c.dt, c.session_id
) AS f
JOIN (
  SELECT dt, session_id, count(*) AS lines, count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM click_log WHERE session_id IS NOT NULL GROUP BY dt, session_id
) AS t ON f.dt IS NOT DISTINCT FROM t.dt AND f.session_id = t.session_id
