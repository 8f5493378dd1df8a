WITH events AS {{timed_events}}, dags AS (
    SELECT dag_id, last(e ORDER BY event_at, id) FILTER (is_final) AS latest,
        max(event_at) FILTER (status = 'success') AS last_success_at
    FROM events e
    GROUP BY dag_id
)
SELECT dag_id, latest.run_id, latest.status, coalesce(latest.records_in, 0) AS last_records_in,
    coalesce(latest.records_out, 0) AS last_records_out, last_success_at,
    (epoch_us((SELECT max(event_at) FROM events)) - epoch_us(last_success_at)) / 1e6
        AS stale_seconds
FROM dags
