SELECT (ts AT TIME ZONE 'UTC')::DATE AS sample_date, metric, count(*) AS samples,
    count(DISTINCT (instance, status)) AS series, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT * FROM metric_samples)
WHERE ts >= (SELECT max(ts) FROM metric_samples) - INTERVAL 168 HOUR
GROUP BY ALL
