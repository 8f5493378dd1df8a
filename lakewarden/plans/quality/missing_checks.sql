SELECT run_id, check_name, succeeded_at
FROM (
    SELECT run_id, unnest(['bronze_min_records', 'gold_has_rows']) AS check_name,
        max(event_at) AS succeeded_at
    FROM {{timed_events}}
    WHERE status = 'success'
    GROUP BY run_id
)
ANTI JOIN (FROM quality_results WHERE status IN ('pass', 'fail')) USING (run_id, check_name)
