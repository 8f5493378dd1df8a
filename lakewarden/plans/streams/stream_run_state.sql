SELECT run_id, dag_id, status, records_in, records_out, error_message,
    min(started_at) OVER run AS first_started_at, event_at AS updated_at,
    count(*) FILTER (status = 'running') OVER run AS attempts
FROM {{timed_events}}
WHERE is_final OR status = 'running'
WINDOW run AS (PARTITION BY run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at DESC, id DESC) = 1
