SELECT instance, metric, status, ts, value,
    CASE WHEN metric = 'quality_failures_total' THEN if(value < 1, 'green', 'red') END AS band
FROM {{finite_samples}}
WHERE ts >= (SELECT max(ts) FROM metric_samples) - INTERVAL 6 HOUR AND metric
    IN ('quality_failures_total', 'last_records_in', 'last_records_out', 'mart_daily_sales_rows')
QUALIFY ts = max(ts) OVER (PARTITION BY instance, metric, status)
