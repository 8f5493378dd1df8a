WITH cells AS (
    SELECT run_id, 'order_id' AS column_name, order_id AS cell, NULL AS number FROM raw_orders
    UNION ALL SELECT run_id, 'customer_id', customer_id, NULL FROM raw_orders
    UNION ALL SELECT run_id, 'sale_date', sale_date::VARCHAR, NULL FROM raw_orders
    UNION ALL SELECT run_id, 'amount', if(amount = 0, '0', amount::VARCHAR), amount FROM raw_orders
    UNION ALL SELECT run_id, 'quantity', quantity::VARCHAR, quantity FROM raw_orders
    UNION ALL SELECT run_id, 'country', country, NULL FROM raw_orders
), usable AS (
    SELECT * REPLACE (if(measure = 'row_count', 'order_id', column_name) AS column_name)
    FROM check_specs
    WHERE comparator IN ('>=', '>', '<=', '<') AND (
        measure = 'row_count'
        OR measure IN ('min_value', 'max_value') AND column_name IN ('amount', 'quantity')
        OR measure IN ('null_share', 'distinct_count') AND column_name
            IN ('order_id', 'customer_id', 'sale_date', 'amount', 'quantity', 'country')
    )
), measured AS (
    SELECT r.run_id, check_name, comparator, threshold, CASE measure
        WHEN 'row_count' THEN count(c.run_id)
        WHEN 'null_share' THEN (count(c.run_id) - count(cell)) / nullif(count(c.run_id), 0)
        WHEN 'distinct_count' THEN count(DISTINCT cell)
        WHEN 'min_value' THEN min(number) FILTER (isfinite(number))
        WHEN 'max_value' THEN max(number) FILTER (isfinite(number))
    END AS observed
    FROM run_requests r
    JOIN usable s ON true
    LEFT JOIN cells c ON c.run_id = r.run_id AND c.column_name = s.column_name
    GROUP BY r.run_id, check_name, measure, comparator, threshold
)
SELECT run_id, check_name, observed AS observed_value, threshold AS threshold_value,
    if(NOT isnan(observed) AND NOT isnan(threshold) AND CASE comparator
        WHEN '>=' THEN observed >= threshold
        WHEN '>' THEN observed > threshold
        WHEN '<=' THEN observed <= threshold
        WHEN '<' THEN observed < threshold
    END, 'pass', 'fail') AS status
FROM measured
