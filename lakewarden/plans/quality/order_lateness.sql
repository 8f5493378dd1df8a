SELECT run_id, CASE
    WHEN age BETWEEN 0 AND 6 THEN 'on_time'
    WHEN age >= 7 THEN 'late'
    WHEN age < 0 THEN 'future'
    ELSE 'undated'
END AS timing,
    count(*) AS orders, sum(money)::DECIMAL(18, 2) AS total_amount,
    max(age)::INTEGER AS max_age_days
FROM (
    SELECT *, (requested_at AT TIME ZONE 'UTC')::DATE - sale_date AS age
    FROM {{silver}} JOIN run_requests USING (run_id)
)
GROUP BY ALL
