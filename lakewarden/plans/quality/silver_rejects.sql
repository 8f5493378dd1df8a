SELECT seq, run_id, order_id, CASE
    WHEN row_number() OVER (PARTITION BY run_id, order_id ORDER BY seq) > 1 THEN 'duplicate'
    WHEN amount IS NULL THEN 'amount_null'
    WHEN NOT isfinite(amount) THEN 'amount_not_finite'
    WHEN amount <= 0 THEN 'amount_not_positive'
END AS reason
FROM raw_orders
QUALIFY reason IS NOT NULL
