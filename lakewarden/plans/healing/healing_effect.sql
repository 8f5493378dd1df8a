WITH starts AS (
    SELECT * FROM run_events
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY started_at, id) = 1
), verdicts AS (
    SELECT run_id, check_name, min(status) AS verdict
    FROM quality_results
    WHERE status IN ('fail', 'pass')
    GROUP BY ALL
), followed AS (
    SELECT check_name, verdict,
        lead(verdict) OVER (PARTITION BY dag_id, check_name ORDER BY started_at, run_id) AS later,
        run_id IN (SELECT run_id FROM healing_actions WHERE status = 'success') AS acted
    FROM verdicts JOIN starts USING (run_id)
)
SELECT check_name, acted, count(*) AS cases, count(*) FILTER (later = 'pass') AS recovered,
    recovered / cases AS recovery_rate
FROM followed
WHERE verdict = 'fail' AND later IS NOT NULL
GROUP BY check_name, acted
