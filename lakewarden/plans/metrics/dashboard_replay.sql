WITH ending AS (
    SELECT max(ts) - INTERVAL 6 HOUR AS ends_at FROM metric_samples
), chart AS (
    SELECT ends_at - to_seconds(15 * unnest(range(1441))) AS chart_time FROM ending
)
SELECT 'stat' AS panel, instance, metric, status, ts, value,
    CASE WHEN metric = 'quality_failures_total' THEN if(value < 1, 'green', 'red') END AS band
FROM {{finite_samples}}, ending
WHERE ts BETWEEN ends_at - INTERVAL 6 HOUR AND ends_at AND metric
    IN ('quality_failures_total', 'last_records_in', 'last_records_out', 'mart_daily_sales_rows')
QUALIFY ts = max(ts) OVER (PARTITION BY instance, metric, status)
UNION ALL
SELECT 'chart', instance, metric, status, chart_time, arg_max(value, s.ts), NULL
FROM chart JOIN {{finite_samples}} s ON s.ts <= chart_time AND s.ts > chart_time - INTERVAL 5 MINUTE
WHERE metric IN ('pipeline_runs_total', 'healing_actions_total')
GROUP BY instance, metric, status, chart_time
