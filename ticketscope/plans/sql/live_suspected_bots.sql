SELECT * FROM log_suspected_bots
