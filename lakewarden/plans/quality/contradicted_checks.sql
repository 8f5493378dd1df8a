WITH compared AS (
    SELECT id, run_id, check_name, status, observed_value, threshold_value,
        if(check_name IN ('bronze_min_records', 'gold_has_rows'), '>=', s.comparator) AS comparator
    FROM quality_results LEFT JOIN check_specs s USING (check_name)
)
SELECT * FROM compared
WHERE comparator IN ('>=', '>', '<=', '<') AND status = if(
    NOT isnan(observed_value) AND NOT isnan(threshold_value) AND (
        observed_value < threshold_value AND contains(comparator, '<')
        OR observed_value = threshold_value AND contains(comparator, '=')
        OR observed_value > threshold_value AND contains(comparator, '>')
    ), 'fail', 'pass'
)
