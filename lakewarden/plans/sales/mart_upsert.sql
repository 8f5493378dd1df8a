WITH written AS (
    SELECT * FROM {{gold}} JOIN run_requests USING (run_id)
    WHERE sale_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_date ORDER BY requested_at DESC, run_id DESC) = 1
)
SELECT sale_date, total_orders, total_amount, avg_amount, run_id AS source_run_id,
    if(sale_date IN (SELECT sale_date FROM daily_mart), 'updated', 'inserted') AS outcome
FROM written
UNION ALL
SELECT sale_date, total_orders, total_amount, avg_amount, NULL, 'kept'
FROM daily_mart ANTI JOIN written USING (sale_date)
