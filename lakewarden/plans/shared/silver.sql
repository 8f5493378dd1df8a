-- The first copy of each order in its run, if its amount is valid, with that amount as money.
SELECT *, amount::VARCHAR::DECIMAL(18, 2) AS money
FROM (
    SELECT * FROM raw_orders
    QUALIFY row_number() OVER (PARTITION BY run_id, order_id ORDER BY seq) = 1
)
WHERE isfinite(amount) AND amount > 0
