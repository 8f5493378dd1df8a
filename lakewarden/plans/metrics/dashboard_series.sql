WITH chart AS (
    SELECT newest - to_seconds(15 * unnest(range(1441))) AS chart_time
    FROM (SELECT max(ts) AS newest FROM metric_samples)
)
SELECT instance, metric, status, chart_time AS ts, arg_max(value, s.ts) AS value
FROM chart JOIN {{finite_samples}} s ON s.ts <= chart_time AND s.ts > chart_time - INTERVAL 5 MINUTE
WHERE metric IN ('pipeline_runs_total', 'healing_actions_total')
GROUP BY instance, metric, status, chart_time
