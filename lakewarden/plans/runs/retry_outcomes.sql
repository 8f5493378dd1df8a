WITH ended AS (
    SELECT *, if(ended_at IS NULL, 'lost', next_status) AS outcome,
        lag(outcome, 1, 'nothing') OVER (PARTITION BY run_id ORDER BY started_at, id) AS "after"
    FROM {{attempts}}
)
SELECT dag_id, "after", count(*) AS attempts, count(*) FILTER (outcome = 'success') AS successes,
    successes / attempts AS success_rate,
    avg(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS mean_seconds
FROM ended
WHERE next_status IS NOT NULL
    OR started_at < (SELECT max(started_at) FROM run_events) - INTERVAL 1800 SECOND
GROUP BY dag_id, "after"
