SELECT dt, payment_method,
  count(*) AS transactions,
  sum(quantity)::BIGINT AS tickets,
  round(sum(amount::DECIMAL(30,8)), 2)::DOUBLE AS revenue
FROM curated_transactions
GROUP BY dt, payment_method
