SELECT run_id, lower(regexp_replace(order_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS plain_id,
    count(*) AS spellings, min(seq) AS first_seq,
    (sum(money) - arg_min(money, seq))::DECIMAL(18, 2) AS surplus_amount
FROM {{silver}}
WHERE order_id IS NOT NULL
GROUP BY run_id, plain_id
HAVING spellings > 1
