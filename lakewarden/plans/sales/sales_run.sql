WITH raw_orders AS (SELECT * REPLACE ('one run' AS run_id) FROM main.raw_orders)
SELECT sale_date, total_orders, total_amount, avg_amount FROM {{gold}} WHERE sale_date IS NOT NULL
