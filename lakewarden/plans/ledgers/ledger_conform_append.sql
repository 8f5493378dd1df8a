SELECT * FROM run_events
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM run_events)
        + row_number() OVER (ORDER BY requested_at, run_id),
    run_id, dag_id, NULL, 'running', TIMESTAMPTZ '2026-05-04 00:00:00+00', NULL, 0, 0, NULL
FROM run_requests
