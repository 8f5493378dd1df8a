SELECT * EXCLUDE (previous)
FROM {{finite_samples}}
WHERE metric IN ('pipeline_runs_total', 'healing_actions_total')
    AND ts >= (SELECT max(ts) FROM metric_samples) - INTERVAL 6 HOUR
