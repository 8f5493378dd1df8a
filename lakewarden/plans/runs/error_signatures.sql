SELECT (coalesce(error_message, '')).split_part(chr(10), 1)
        .translate('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        .regexp_replace('[a-z0-9]*[0-9][a-z0-9]*', '#', 'g')
        .regexp_replace('[ \t\r]+', ' ', 'g').regexp_replace('^ | $', '', 'g') AS signature,
    count(*) AS events, count(DISTINCT run_id) AS runs, count(DISTINCT dag_id) AS dags,
    min(started_at) AS first_seen_at, max(started_at) AS last_seen_at
FROM run_events
WHERE status = 'failed'
GROUP BY signature
