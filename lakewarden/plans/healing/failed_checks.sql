SELECT id, run_id, check_name, observed_value, threshold_value, created_at, EXISTS (
    SELECT 1 FROM quality_results p
    WHERE p.run_id = f.run_id AND p.check_name = f.check_name AND p.status = 'pass'
        AND (p.created_at, p.id) > (f.created_at, f.id)
) AS passed_later
FROM quality_results f
WHERE status = 'fail'
