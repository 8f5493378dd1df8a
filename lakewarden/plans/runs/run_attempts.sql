SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY started_at, id) AS attempt, dag_id,
    started_at, ended_at, CASE
        WHEN ended_at IS NOT NULL THEN next_status
        WHEN next_status = 'running'
            OR started_at < (SELECT max(started_at) FROM run_events) - INTERVAL 1800 SECOND
            THEN 'lost'
        ELSE 'open'
    END AS outcome,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM {{attempts}}
