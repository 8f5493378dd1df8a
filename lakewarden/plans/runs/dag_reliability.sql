SELECT
    CASE grouping(dag_id, event_date) WHEN 0 THEN 'day' WHEN 1 THEN 'dag' ELSE 'all' END AS level,
    dag_id, event_date, count(DISTINCT run_id) AS runs,
    count(*) FILTER (status = 'success') AS successes,
    count(*) FILTER (status = 'failed') AS failures,
    successes / count(*) AS success_rate,
    coalesce(sum(records_in) FILTER (status = 'success'), 0)::BIGINT AS records_in
FROM (SELECT *, (event_at AT TIME ZONE 'UTC')::DATE AS event_date FROM {{timed_events}})
WHERE is_final
GROUP BY ROLLUP (dag_id, event_date)
HAVING count(*) > 0
