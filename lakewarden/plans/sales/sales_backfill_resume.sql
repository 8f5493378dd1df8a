SELECT run_id, dag_id,
    1 + (SELECT count(*) FROM run_events e WHERE e.run_id = r.run_id AND status = 'running')
        AS attempt,
    records_in, records_out
FROM {{run_counts}} r
WHERE run_id NOT IN (SELECT run_id FROM run_events WHERE status = 'success')
