WITH flagged AS (
    SELECT 'run_events' AS ledger, id, run_id,
        status NOT IN ('running', 'success', 'failed') AS unknown_status,
        id > min(id) OVER (PARTITION BY run_id, dag_id, task_id, status, started_at, finished_at,
            records_in, records_out, error_message) AS repeated,
        status IN ('success', 'failed') AND finished_at IS NULL
            OR status = 'running' AND finished_at IS NOT NULL AS bad_finish
    FROM run_events
    UNION ALL
    SELECT 'quality_results', id, run_id, status NOT IN ('pass', 'fail'),
        id > min(id) OVER (PARTITION BY run_id, check_name, status, observed_value,
            threshold_value, details, created_at), false
    FROM quality_results
    UNION ALL
    SELECT 'healing_actions', id, run_id, status NOT IN ('success', 'skipped', 'failed'),
        id > min(id) OVER (PARTITION BY run_id, action_name, status, details, created_at), false
    FROM healing_actions
)
SELECT ledger, id, issue, run_id
FROM (SELECT *, run_id NOT IN (SELECT run_id FROM run_events) AS unknown_run FROM flagged)
UNPIVOT (applies FOR issue IN (unknown_status, unknown_run, repeated, bad_finish))
WHERE applies
