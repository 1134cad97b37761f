SELECT dt, sessions_total, sessions_purchase FROM log_funnel
