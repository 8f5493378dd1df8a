SELECT run_id, coalesce(action_name, 'quality_gate') AS action_name,
    if(check_name IS NULL, 'skipped', 'success') AS status
FROM (
    SELECT run_id FROM run_events WHERE status IN ('success', 'failed')
    UNION SELECT run_id FROM {{failures}} WHERE pending
) LEFT JOIN {{failures}} USING (run_id)
EXCEPT SELECT run_id, action_name, status FROM healing_actions
