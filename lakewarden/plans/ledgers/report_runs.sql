SELECT row_number() OVER (ORDER BY started_at DESC, id DESC) AS position,
    id, run_id, status, records_in, records_out, started_at, finished_at
FROM run_events
ORDER BY position
