SELECT run_id, action_name, 'success' AS status
FROM {{failures}}
WHERE pending
QUALIFY dense_rank() OVER (ORDER BY run_id DESC) <= 10
