SELECT * FROM log_funnel
