WITH silver AS {{silver}}, pairs AS (
    SELECT run_id, lag(run_id) OVER dag AS previous_run_id, orders,
        lag(orders) OVER dag AS previous_orders
    FROM run_requests
    JOIN (SELECT run_id, count(*) AS orders FROM silver GROUP BY ALL) USING (run_id)
    WINDOW dag AS (PARTITION BY dag_id ORDER BY requested_at, run_id)
    QUALIFY previous_run_id IS NOT NULL
), sides AS (
    SELECT p.*, amount, 1 AS own FROM pairs p JOIN silver s ON s.run_id = p.run_id
    UNION ALL SELECT p.*, amount, 0 FROM pairs p JOIN silver s ON s.run_id = p.previous_run_id
), gaps AS (
    SELECT *, sum(own) OVER up_to / orders - sum(1 - own) OVER up_to / previous_orders AS gap
    FROM sides
    WINDOW up_to AS (PARTITION BY run_id ORDER BY amount)
)
SELECT run_id, previous_run_id, orders, previous_orders, max(abs(gap)) AS distance
FROM gaps
GROUP BY ALL
