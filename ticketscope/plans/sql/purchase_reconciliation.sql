SELECT
  coalesce(c.session_id, t.session_id) AS session_id,
  coalesce(c.event_id, t.event_id) AS event_id,
  coalesce(c.n, 0) AS purchase_clicks,
  coalesce(t.n, 0) AS transactions,
  CASE WHEN coalesce(c.n, 0) > 0 AND coalesce(t.n, 0) > 0 THEN 'matched'
       WHEN coalesce(c.n, 0) > 0 THEN 'click_only' ELSE 'transaction_only' END AS status
FROM (
  SELECT session_id, event_id, count(*) AS n FROM curated_clickstream
  WHERE event_type = 'purchase' AND session_id IS NOT NULL AND event_id IS NOT NULL
  GROUP BY session_id, event_id
) AS c
FULL OUTER JOIN (
  SELECT session_id, event_id, count(*) AS n FROM curated_transactions
  WHERE session_id IS NOT NULL AND event_id IS NOT NULL
  GROUP BY session_id, event_id
) AS t ON c.session_id = t.session_id AND c.event_id = t.event_id
