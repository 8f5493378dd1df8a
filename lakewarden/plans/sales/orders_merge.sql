SELECT order_id, customer_id, sale_date, amount, quantity, country,
    first_value(run_id) OVER so_far AS first_run_id, run_id AS last_run_id,
    row_number() OVER so_far AS runs
FROM {{silver}} JOIN run_requests USING (run_id)
WHERE order_id IS NOT NULL
WINDOW so_far AS (PARTITION BY order_id ORDER BY requested_at, run_id)
QUALIFY lead(run_id) OVER so_far IS NULL
