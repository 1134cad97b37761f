SELECT payment_method, count(*) AS transactions
FROM curated_transactions
WHERE payment_method IS NULL OR payment_method NOT IN ('card', 'bizum', 'transfer', 'cash')
GROUP BY payment_method
