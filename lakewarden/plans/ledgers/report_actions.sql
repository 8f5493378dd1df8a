SELECT row_number() OVER (ORDER BY created_at DESC, id DESC) AS position, *
FROM healing_actions
ORDER BY position
