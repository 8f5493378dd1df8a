SELECT run_id, action_name, 'success' AS status FROM {{failures}} WHERE pending
