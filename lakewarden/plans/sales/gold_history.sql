WITH changes AS (
    SELECT * FROM {{gold}} JOIN run_requests USING (run_id)
    WHERE sale_date IS NOT NULL
    WINDOW runs AS (PARTITION BY dag_id, sale_date ORDER BY requested_at, run_id)
    QUALIFY total_orders IS DISTINCT FROM lag(total_orders) OVER runs
        OR total_amount IS DISTINCT FROM lag(total_amount) OVER runs
)
SELECT dag_id, sale_date, row_number() OVER versions AS version, run_id, total_orders, total_amount,
    requested_at AS valid_from, lead(requested_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY dag_id, sale_date ORDER BY requested_at, run_id)
