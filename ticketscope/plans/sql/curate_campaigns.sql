SELECT * FROM curated_campaigns
