SELECT run_id, rule, violations, rows_checked
FROM (
    SELECT run_id, count(*) AS rows_checked,
        count(*) FILTER (order_id IS NULL) AS order_id_not_null,
        count(*) FILTER (customer_id IS NULL) AS customer_id_not_null,
        count(*) FILTER (sale_date IS NULL) AS sale_date_not_null,
        count(*) FILTER (amount IS NULL) AS amount_not_null,
        count(*) FILTER (quantity IS NULL) AS quantity_not_null,
        count(*) FILTER (country IS NULL) AS country_not_null,
        count(order_id) - count(DISTINCT order_id) AS order_id_unique,
        count(*) FILTER (amount <= 0 OR NOT isfinite(amount)) AS amount_positive
    FROM raw_orders
    GROUP BY run_id
) UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (run_id, rows_checked))))
