SELECT run_id, order_id, count(DISTINCT seq) AS copies,
    count(DISTINCT (customer_id, sale_date, amount, quantity, country)) AS variants,
    min(seq) AS first_seq, bool_or(good) AND NOT first(good ORDER BY seq) AS lost
FROM (SELECT *, coalesce(isfinite(amount) AND amount > 0, false) AS good FROM raw_orders)
WHERE order_id IS NOT NULL
GROUP BY run_id, order_id
HAVING variants > 1
