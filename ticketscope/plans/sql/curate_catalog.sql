SELECT * FROM curated_catalog
