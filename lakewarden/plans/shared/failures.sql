-- Each run's distinct failed checks with their built-in action, and whether the run is pending.
SELECT run_id, check_name, count(*) AS failures, min(created_at) AS first_failed_at,
    CASE check_name
        WHEN 'gold_has_rows' THEN 'gold_table_refresh_required'
        WHEN 'bronze_min_records' THEN 'source_volume_alert'
        ELSE 'manual_review_' || check_name
    END AS action_name,
    run_id NOT IN (SELECT run_id FROM healing_actions WHERE status IN ('success', 'skipped'))
        AS pending
FROM quality_results
WHERE status = 'fail'
GROUP BY run_id, check_name
