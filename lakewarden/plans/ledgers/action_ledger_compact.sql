SELECT *, count(*) OVER (PARTITION BY run_id, action_name, status) AS copies
FROM healing_actions
QUALIFY row_number() OVER (PARTITION BY run_id, action_name, status ORDER BY created_at, id) = 1
