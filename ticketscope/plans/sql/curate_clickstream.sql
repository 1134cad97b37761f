SELECT * FROM curated_clickstream
