WITH events AS {{timed_events}}, latest AS (
    SELECT * FROM events
    WHERE is_final OR status = 'running'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at DESC, id DESC) = 1
)
SELECT run_id, dag_id,
    CASE status WHEN 'running' THEN 'timed_out' WHEN 'success' THEN 'refresh' ELSE status END
        AS reason,
    event_at AS last_event_at
FROM latest e
WHERE status = 'failed'
    OR status = 'running' AND event_at < (SELECT max(event_at) FROM events) - INTERVAL 1800 SECOND
    OR status = 'success' AND EXISTS (
        SELECT 1 FROM healing_actions a
        WHERE a.run_id = e.run_id AND a.action_name = 'gold_table_refresh_required'
            AND a.status = 'success' AND a.created_at >= e.event_at
    )
