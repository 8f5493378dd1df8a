WITH covered AS (
    SELECT DISTINCT dag_id, time_bucket(INTERVAL 1 HOUR, min(started_at)) AS slot
    FROM run_events
    WHERE starts_with(run_id, 'scheduled__')
    GROUP BY dag_id, run_id
)
SELECT dag_id, slot + INTERVAL 1 HOUR AS gap_start,
    lead(slot) OVER (PARTITION BY dag_id ORDER BY slot) AS gap_end,
    date_sub('hour', gap_start, gap_end) AS missed_hours
FROM covered
QUALIFY missed_hours > 0
