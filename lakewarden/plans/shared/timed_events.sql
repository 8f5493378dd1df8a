SELECT *, coalesce(finished_at, started_at) AS event_at, status IN ('success', 'failed') AS is_final
FROM run_events
