WITH taken AS (SELECT run_id, action_name FROM healing_actions WHERE status = 'success')
SELECT run_id, check_name, action_name AS expected_action,
    if(run_id IN (SELECT run_id FROM taken), 'other_action', 'skipped') AS masked_by,
    first_failed_at
FROM {{failures}} ANTI JOIN taken USING (run_id, action_name)
WHERE NOT pending
