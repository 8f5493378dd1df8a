WITH numbered AS (
    SELECT run_id, (requested_at AT TIME ZONE 'UTC')::DATE AS day, unnest(range(1, 501)) AS seq
    FROM run_requests
), drawn AS (
    SELECT *, [
        ('0x' || md5(concat_ws('/', day, seq, field))[:12])::BIGINT
        FOR field IN ['customer_id', 'sale_date', 'amount', 'quantity']
    ] AS draws
    FROM numbered
)
SELECT seq, run_id, printf('order-%s-%04d', strftime(day, '%Y%m%d'), seq) AS order_id,
    printf('customer-%03d', 1 + draws[1] % 90) AS customer_id,
    day - (draws[2] % 7)::INTEGER AS sale_date, (1000 + draws[3] % 49001) / 100 AS amount,
    (1 + draws[4] % 8)::INTEGER AS quantity, 'BR' AS country
FROM drawn
