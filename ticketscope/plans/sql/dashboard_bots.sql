SELECT dt, ip, page, requests, errors, purchases FROM log_suspected_bots
