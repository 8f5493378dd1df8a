WITH latest AS (
    SELECT * FROM {{timed_events}} WHERE is_final ORDER BY event_at DESC, id DESC LIMIT 1
)
SELECT 'pipeline_runs_total' AS metric, wanted AS status,
    (SELECT count(*) FROM run_events e WHERE e.status = wanted)::DOUBLE AS value
FROM (VALUES ('running'), ('success'), ('failed')) s(wanted)
UNION ALL
SELECT 'healing_actions_total', wanted,
    (SELECT count(*) FROM healing_actions a WHERE a.status = wanted)
FROM (VALUES ('success'), ('skipped'), ('failed')) s(wanted)
UNION ALL SELECT 'quality_failures_total', NULL, count(*) FROM quality_results WHERE status = 'fail'
UNION ALL SELECT 'mart_daily_sales_rows', NULL, count(*) FROM daily_mart
UNION ALL SELECT 'last_records_in', NULL, coalesce(max(records_in), 0) FROM latest
UNION ALL SELECT 'last_records_out', NULL, coalesce(max(records_out), 0) FROM latest
