SELECT run_id, check_name, row_number() OVER (PARTITION BY run_id ORDER BY check_name) AS position,
    failures
FROM {{failures}}
WHERE check_name NOT IN ('gold_has_rows', 'bronze_min_records')
