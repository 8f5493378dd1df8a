WITH cells AS (
    SELECT run_id, 'order_id' AS column_name, order_id AS cell, length(order_id)::DOUBLE AS number
    FROM raw_orders
    UNION ALL SELECT run_id, 'customer_id', customer_id, length(customer_id) FROM raw_orders
    UNION ALL
    SELECT run_id, 'sale_date', sale_date::VARCHAR, sale_date - DATE '1970-01-01' FROM raw_orders
    UNION ALL SELECT run_id, 'amount', if(amount = 0, '0', amount::VARCHAR), amount FROM raw_orders
    UNION ALL SELECT run_id, 'quantity', quantity::VARCHAR, quantity FROM raw_orders
    UNION ALL SELECT run_id, 'country', country, length(country) FROM raw_orders
)
SELECT run_id, column_name, count(*) AS row_count, count(*) - count(cell) AS nulls,
    count(DISTINCT cell) AS distinct_values,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value,
    avg(number) FILTER (isfinite(number)) AS mean_value
FROM cells
GROUP BY run_id, column_name
