SELECT run_id, coalesce(r.action_name, 'manual_review_' || check_name) AS action_name,
    'success' AS status, count(*) AS checks
FROM {{failures}} LEFT JOIN healing_rules r USING (check_name)
WHERE pending
GROUP BY 1, 2
