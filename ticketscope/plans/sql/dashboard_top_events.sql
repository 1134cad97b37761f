SELECT * FROM log_top_events
