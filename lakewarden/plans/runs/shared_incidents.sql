WITH judged AS (
    SELECT time_bucket(INTERVAL 1 HOUR, event_at) AS slot, dag_id, run_id, status = 'failed'
        OR run_id IN (SELECT run_id FROM quality_results WHERE status = 'fail') AS bad
    FROM {{timed_events}}
    WHERE is_final
), troubled AS (
    SELECT slot, slot - to_hours(row_number() OVER (ORDER BY slot)) AS incident
    FROM judged
    GROUP BY slot
    HAVING count(DISTINCT dag_id) FILTER (bad) > greatest(1, count(DISTINCT dag_id) / 2)
)
SELECT min(slot) AS began_at, max(slot) + INTERVAL 1 HOUR AS ended_at,
    count(DISTINCT dag_id) AS affected_dags, count(DISTINCT run_id) AS affected_runs
FROM judged JOIN troubled USING (slot)
WHERE bad
GROUP BY incident
