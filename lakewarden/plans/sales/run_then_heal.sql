WITH runs AS {{run_counts}}, remedies AS (
    SELECT run_id, action_name FROM {{failures}} SEMI JOIN runs USING (run_id)
    UNION SELECT run_id, 'source_volume_alert' FROM runs WHERE records_in < 100
    UNION SELECT run_id, 'gold_table_refresh_required' FROM runs WHERE records_out = 0
)
SELECT run_id, action_name, 'success' AS status FROM remedies
UNION SELECT run_id, 'quality_gate', 'skipped' FROM runs ANTI JOIN remedies USING (run_id)
EXCEPT SELECT run_id, action_name, status FROM healing_actions
