SELECT * FROM raw_orders
WHERE run_id = (
    SELECT run_id FROM raw_orders GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1
)
