SELECT * FROM log_errors_latency
