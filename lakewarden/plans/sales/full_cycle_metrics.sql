WITH totals AS (
    SELECT count(*) AS runs,
        count(*) FILTER (records_in < 100) + count(*) FILTER (records_out = 0) AS failures,
        count(*) FILTER (records_in >= 100 AND records_out > 0) AS healthy,
        last(r ORDER BY requested_at, run_id) AS latest
    FROM {{run_counts}} r
)
SELECT metric, status, coalesce(figure, 0)::DOUBLE AS value
FROM totals, LATERAL (VALUES
    ('pipeline_runs_total', 'running', runs),
    ('pipeline_runs_total', 'success', runs),
    ('pipeline_runs_total', 'failed', 0),
    ('healing_actions_total', 'success', failures),
    ('healing_actions_total', 'skipped', healthy),
    ('healing_actions_total', 'failed', 0),
    ('quality_failures_total', NULL, failures),
    ('last_records_in', NULL, latest.records_in),
    ('last_records_out', NULL, latest.records_out),
    ('mart_daily_sales_rows', NULL, latest.dated_days)
) gauges(metric, status, figure)
