SELECT transaction_id, sum(n)::BIGINT AS copies, count(*) AS versions
FROM (
  SELECT transaction_id, "timestamp", dt, session_id, event_id, quantity, amount, payment_method, utm_campaign, created_at,
         count(*) AS n
  FROM ticket_transactions
  WHERE trim(transaction_id) <> ''
  GROUP BY ALL
) AS v
GROUP BY transaction_id
HAVING sum(n) > 1
