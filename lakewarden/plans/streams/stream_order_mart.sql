WITH raw_orders AS (
    SELECT message_id AS seq, 'one run' AS run_id, *
    FROM {{validated_messages}}
    WHERE outcome = 'accepted'
)
SELECT sale_date, total_orders, total_amount, avg_amount FROM {{gold}}
