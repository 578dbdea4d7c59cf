SELECT update_id, measured_at, * EXCLUDE (update_id, measured_at, received_at, is_deleted)
FROM {scored_updates}
WHERE NOT is_deleted
