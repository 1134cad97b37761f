SELECT c.event_id, c.name, c.capacity,
  coalesce(t.tickets, 0)::BIGINT AS tickets_sold,
  ((20000 * coalesce(t.tickets, 0) + c.capacity) // (2 * c.capacity))::DOUBLE / 10000 AS sell_through
FROM curated_catalog AS c
LEFT JOIN (SELECT event_id, sum(quantity) AS tickets FROM curated_transactions GROUP BY event_id) AS t
  ON c.event_id = t.event_id
