SELECT run_id, count(*) AS failed_checks, min(first_failed_at) AS first_failed_at,
    (SELECT count(*) FROM healing_actions a WHERE a.run_id = f.run_id AND status = 'failed')
        AS failed_actions
FROM {{failures}} f
WHERE pending
GROUP BY run_id
