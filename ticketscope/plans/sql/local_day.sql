SELECT request_id, local_day FROM tracking_posts
