WITH compared AS (
    SELECT run_id, (SELECT count(*) FROM raw_orders o WHERE o.run_id = r.run_id) AS landed_rows, (
        SELECT last(records_in ORDER BY event_at, id) FROM {{timed_events}} e
        WHERE e.run_id = r.run_id AND status = 'success'
    ) AS recorded_rows
    FROM (SELECT run_id FROM run_requests UNION SELECT run_id FROM raw_orders) r
)
SELECT *, CASE
    WHEN run_id NOT IN (SELECT run_id FROM run_requests) THEN 'unrequested'
    WHEN recorded_rows IS NULL THEN 'unrecorded'
    WHEN landed_rows = recorded_rows THEN 'match'
    WHEN landed_rows > recorded_rows THEN 'surplus'
    ELSE 'short'
END AS verdict
FROM compared
