WITH priced AS (
  SELECT DISTINCT transaction_id, event_id, quantity, amount, amount / quantity AS ticket_price FROM valid_transactions
),
usual AS (
  SELECT event_id, list_sort(list(ticket_price))[(count(*) + 1) // 2] AS median_price FROM priced GROUP BY event_id
)
SELECT transaction_id, event_id, quantity, amount, ticket_price, median_price
FROM priced JOIN usual USING (event_id)
WHERE ticket_price > 2 * median_price OR ticket_price < median_price / 2
