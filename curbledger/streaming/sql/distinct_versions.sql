SELECT DISTINCT * EXCLUDE (update_id, delivered_at) FROM request_updates
