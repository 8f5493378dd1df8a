-- Daily totals per run. The average is worked out in whole cents, half up.
SELECT run_id, sale_date, count(*) AS total_orders, sum(money)::DECIMAL(18, 2) AS total_amount,
    ((((200 * sum(money))::HUGEINT + count(*)) // (2 * count(*)))::BIGINT * 0.01)::DECIMAL(18, 2)
        AS avg_amount
FROM {{silver}}
GROUP BY run_id, sale_date
