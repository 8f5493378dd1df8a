WITH rises AS (
    SELECT instance, ts, if(value < previous, value, value - previous) AS rise
    FROM {{finite_samples}}
    WHERE metric = 'quality_failures_total' AND status IS NULL AND rise > 0
), spaced AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY instance ORDER BY ts) + INTERVAL 5 MINUTE AS opens
    FROM rises
)
SELECT instance, min(ts) AS fired_at, max(ts) AS last_trigger_at, count(*) AS triggers,
    sum(rise) AS new_failures
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY instance ORDER BY ts) AS alert FROM spaced
)
GROUP BY instance, alert
