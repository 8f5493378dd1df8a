WITH counted AS (
    SELECT *, count(*) FILTER (status = 'pass') OVER (
        PARTITION BY dag_id, check_name ORDER BY created_at DESC, id DESC
    ) AS passes_from_here
    FROM quality_results
    JOIN (SELECT run_id, arg_min(dag_id, id) AS dag_id FROM run_events GROUP BY ALL) USING (run_id)
    WHERE status IN ('pass', 'fail')
)
SELECT first(id ORDER BY created_at, id) AS first_id, dag_id, check_name,
    min(created_at) AS first_failed_at, max(created_at) FILTER (status = 'fail') AS last_failed_at,
    count(*) FILTER (status = 'fail') AS failures,
    count(DISTINCT run_id) FILTER (status = 'fail') AS runs,
    max(created_at) FILTER (status = 'pass') AS cleared_at
FROM counted
GROUP BY dag_id, check_name, passes_from_here
HAVING failures > 0
