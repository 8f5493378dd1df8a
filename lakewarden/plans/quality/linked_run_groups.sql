WITH RECURSIVE held AS (SELECT DISTINCT run_id, order_id FROM raw_orders WHERE order_id <> ''),
links AS (SELECT DISTINCT a.run_id, b.run_id AS other FROM held a JOIN held b USING (order_id)),
smallest(run_id, group_id) AS (
    SELECT DISTINCT run_id, run_id FROM raw_orders
    UNION
    SELECT other, min(group_id) FROM smallest JOIN links USING (run_id) GROUP BY other
), members AS (SELECT run_id, min(group_id) AS group_id FROM smallest GROUP BY run_id)
SELECT run_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_runs, (
    SELECT count(DISTINCT order_id) FROM held JOIN members o USING (run_id)
    WHERE o.group_id = m.group_id
) AS group_orders
FROM members m
