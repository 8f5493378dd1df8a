SELECT *, (run_id, action_name, status) IN (SELECT run_id, action_name, status FROM healing_actions)
    AS recorded
FROM (
    SELECT run_id, coalesce(action_name, 'quality_gate') AS action_name,
        if(check_name IS NULL, 'skipped', 'success') AS status
    FROM (SELECT DISTINCT run_id FROM run_events) LEFT JOIN {{failures}} USING (run_id)
)
