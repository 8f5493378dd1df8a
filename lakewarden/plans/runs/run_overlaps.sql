WITH spans AS (SELECT * FROM {{attempts}} WHERE ended_at > started_at)
SELECT a.id, a.run_id, a.dag_id, a.started_at, count(*) AS active_others
FROM spans a
JOIN spans b ON b.dag_id = a.dag_id AND b.id <> a.id
    AND b.started_at <= a.started_at AND a.started_at < b.ended_at
GROUP BY ALL
