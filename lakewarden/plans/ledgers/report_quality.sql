SELECT row_number() OVER (ORDER BY created_at DESC, id DESC) AS position, * EXCLUDE (details)
FROM quality_results
ORDER BY position
