WITH events AS {{timed_events}}, entries AS (
    SELECT 'pipeline_runs_total' AS metric, status AS word, event_at FROM events
    UNION ALL SELECT 'quality_failures_total', status, created_at FROM quality_results
    UNION ALL SELECT 'healing_actions_total', status, created_at FROM healing_actions
), steps AS (
    SELECT to_timestamp(15 * unnest(range(last_step - 40319, last_step + 1))) AS ts
    FROM (SELECT (epoch_us(max(event_at)) + 14999999) // 15000000 AS last_step FROM entries)
), totals AS (
    SELECT DISTINCT *, count(*) OVER (PARTITION BY metric, word ORDER BY event_at) AS total
    FROM entries
), counters AS (
    SELECT * FROM steps, (VALUES
        ('pipeline_runs_total', 'running'), ('pipeline_runs_total', 'success'),
        ('pipeline_runs_total', 'failed'), ('quality_failures_total', 'fail'),
        ('healing_actions_total', 'success'), ('healing_actions_total', 'skipped'),
        ('healing_actions_total', 'failed')
    ) series(metric, word)
), latest AS (
    SELECT * FROM steps ASOF LEFT JOIN (
        SELECT * FROM events WHERE is_final QUALIFY id = max(id) OVER (PARTITION BY event_at)
    ) e ON ts >= event_at
)
SELECT ts, c.metric, nullif(c.word, 'fail') AS status, coalesce(total, 0)::DOUBLE AS value
FROM counters c
ASOF LEFT JOIN totals t ON c.metric = t.metric AND c.word = t.word AND ts >= event_at
UNION ALL SELECT ts, 'last_records_in', NULL, coalesce(records_in, 0) FROM latest
UNION ALL SELECT ts, 'last_records_out', NULL, coalesce(records_out, 0) FROM latest
