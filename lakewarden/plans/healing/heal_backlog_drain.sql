SELECT run_id, ahead // 10 + 1 AS sweep, ahead // 10 * 60 AS wait_seconds, actions
FROM (
    SELECT run_id, count(*) AS actions, row_number() OVER (ORDER BY run_id DESC) - 1 AS ahead
    FROM {{failures}}
    WHERE pending
    GROUP BY run_id
)
