-- The latest update of each account, scored.
FROM {scored_updates}
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY measured_at DESC, update_id DESC) = 1
