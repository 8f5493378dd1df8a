WITH counted AS (
    SELECT *, count(*) FILTER (status = 'success')
        OVER (PARTITION BY dag_id ORDER BY event_at DESC, id DESC) AS successes_from_here
    FROM {{timed_events}}
    WHERE is_final
)
SELECT first(id ORDER BY event_at, id) AS first_id, dag_id, min(event_at) AS began_at,
    count(*) FILTER (status = 'failed') AS failed_events,
    count(DISTINCT run_id) FILTER (status = 'failed') AS runs,
    max(event_at) FILTER (status = 'success') AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(began_at)) / 1e6 AS recovery_seconds
FROM counted
GROUP BY dag_id, successes_from_here
HAVING failed_events > 0
