WITH waited AS (
    SELECT check_name, (
        SELECT (epoch_us(min(a.created_at)) - epoch_us(f.first_failed_at)) / 1e6
        FROM healing_actions a
        WHERE a.run_id = f.run_id AND a.action_name = f.action_name AND a.status = 'success'
            AND a.created_at >= f.first_failed_at
    ) AS wait
    FROM {{failures}} f
)
SELECT check_name, failures, healed, waits[(50 * healed + 99) // 100] AS p50_seconds,
    waits[(95 * healed + 99) // 100] AS p95_seconds, waits[healed] AS max_seconds
FROM (
    SELECT check_name, count(*) AS failures, count(wait) AS healed,
        list(wait ORDER BY wait) FILTER (wait IS NOT NULL) AS waits
    FROM waited
    GROUP BY check_name
)
