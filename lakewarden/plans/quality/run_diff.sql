WITH orders AS (
    SELECT run_id, order_id, {customer_id: customer_id, sale_date: sale_date, amount: amount,
        quantity: quantity, country: country} AS content
    FROM {{silver}}
    WHERE order_id IS NOT NULL
), pairs AS (
    SELECT run_id, dag_id,
        lag(run_id) OVER (PARTITION BY dag_id ORDER BY requested_at, run_id) AS previous_run_id
    FROM run_requests
    QUALIFY previous_run_id IS NOT NULL
), sides AS (
    SELECT p.run_id, order_id, content, true AS is_current FROM pairs p JOIN orders USING (run_id)
    UNION ALL
    SELECT p.run_id, order_id, content, false
    FROM pairs p JOIN orders o ON o.run_id = p.previous_run_id
), fates AS (
    SELECT run_id, CASE
        WHEN bool_and(is_current) THEN 'added'
        WHEN NOT bool_or(is_current) THEN 'removed'
        WHEN count(DISTINCT content) = 2 THEN 'changed'
        ELSE 'unchanged'
    END AS fate
    FROM sides
    GROUP BY run_id, order_id
)
SELECT run_id, dag_id, previous_run_id,
    count(*) FILTER (fate = 'added') AS added, count(*) FILTER (fate = 'removed') AS removed,
    count(*) FILTER (fate = 'changed') AS changed, count(*) FILTER (fate = 'unchanged') AS unchanged
FROM pairs LEFT JOIN fates USING (run_id)
GROUP BY ALL
