SELECT id, run_id, dag_id, records_in, median(records_in) OVER recent AS baseline,
    CASE WHEN records_in < baseline / 2 THEN 'low' WHEN records_in > baseline * 2 THEN 'high' END
        AS direction
FROM {{timed_events}}
WHERE status = 'success' AND records_in IS NOT NULL
WINDOW recent AS (
    PARTITION BY dag_id ORDER BY event_at, id ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent = 24 AND direction IS NOT NULL
