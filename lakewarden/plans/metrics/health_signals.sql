WITH samples AS {{finite_samples}}, flags AS (
    SELECT instance, ts,
        bool_and(value = 0 OR previous IS NULL OR value = previous)
            FILTER (metric = 'quality_failures_total') AS failures_ok,
        bool_and(value > 100) FILTER (metric = 'last_records_in') AS records_in_ok,
        bool_and(value > 0) FILTER (metric = 'last_records_out') AS records_out_ok,
        bool_and(value > 0 OR (instance, ts) IN (
            SELECT instance, ts FROM samples
            WHERE metric = 'pipeline_runs_total' AND status = 'success' AND value = 0
        )) FILTER (metric = 'mart_daily_sales_rows') AS mart_ok
    FROM samples
    WHERE status IS NULL
    GROUP BY instance, ts
)
SELECT *, failures_ok AND records_in_ok AND records_out_ok AND mart_ok AS healthy
FROM (SELECT DISTINCT instance, ts FROM metric_samples) LEFT JOIN flags USING (instance, ts)
