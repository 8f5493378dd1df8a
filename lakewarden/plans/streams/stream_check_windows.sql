SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, check_name, count(*) AS results,
    count(*) FILTER (status = 'fail') AS failures, failures / results AS failure_rate
FROM (
    SELECT *, time_bucket(INTERVAL 1 HOUR, created_at) - to_hours(unnest(range(6))) AS window_start
    FROM quality_results
)
WHERE status IN ('pass', 'fail')
GROUP BY window_start, check_name
