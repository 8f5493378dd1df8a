WITH entries AS (
    SELECT 'event' AS kind, id, run_id, dag_id, status AS word, event_at FROM {{timed_events}}
    UNION ALL SELECT 'result', id, run_id, NULL, status, created_at FROM quality_results
    UNION ALL SELECT 'action', id, run_id, NULL, status, created_at FROM healing_actions
)
SELECT run_id, last(dag_id ORDER BY event_at, id) FILTER (is_state) AS dag_id,
    last(word ORDER BY event_at, id) FILTER (is_state) AS status,
    count(*) FILTER (kind = 'event' AND word = 'running') AS attempts,
    count(*) FILTER (kind = 'result' AND word = 'pass') AS checks_passed,
    count(*) FILTER (kind = 'result' AND word = 'fail') AS checks_failed,
    count(*) FILTER (kind = 'action') AS actions, max(event_at) AS last_activity_at
FROM (
    SELECT *, kind = 'event' AND word IN ('running', 'success', 'failed') AS is_state FROM entries
)
GROUP BY run_id
