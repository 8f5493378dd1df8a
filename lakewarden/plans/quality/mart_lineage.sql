WITH cells AS (
    SELECT b.*, dag_id, requested_at, coalesce(total_orders, 0) AS silver_rows
    FROM (SELECT sale_date, run_id, count(*) AS bronze_rows FROM raw_orders GROUP BY ALL) b
    JOIN run_requests USING (run_id)
    LEFT JOIN {{gold}} USING (run_id, sale_date)
    WHERE sale_date IS NOT NULL
)
SELECT sale_date, run_id, dag_id, bronze_rows, silver_rows, silver_rows > 0 AND row_number() OVER (
    PARTITION BY sale_date, silver_rows > 0 ORDER BY requested_at DESC, run_id DESC
) = 1 AS is_latest
FROM cells
