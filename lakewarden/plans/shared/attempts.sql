-- Every start event with the event that follows it in its run.
SELECT * FROM (
    SELECT *, lead(status) OVER run AS next_status,
        CASE WHEN lead(is_final) OVER run THEN lead(event_at) OVER run END AS ended_at
    FROM {{timed_events}}
    WHERE is_final OR status = 'running'
    WINDOW run AS (PARTITION BY run_id ORDER BY started_at, id)
)
WHERE status = 'running'
