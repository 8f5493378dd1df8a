SELECT id, run_id, check_name, created_at AS failed_at, created_at + INTERVAL 60 SECOND AS deadline
FROM quality_results f
WHERE status = 'fail' AND NOT EXISTS (
    SELECT 1 FROM healing_actions a
    WHERE a.run_id = f.run_id AND a.status = 'success'
        AND a.created_at BETWEEN f.created_at AND f.created_at + INTERVAL 60 SECOND
)
