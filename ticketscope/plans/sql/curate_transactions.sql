SELECT * FROM curated_transactions
