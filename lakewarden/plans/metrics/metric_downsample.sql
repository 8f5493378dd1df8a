SELECT instance, metric, status, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start,
    count(*) AS samples, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    arg_max(value, ts) AS last_value, CASE WHEN ends_with(metric, '_total') THEN sum(
        CASE WHEN previous IS NULL THEN 0 WHEN value < previous THEN value ELSE value - previous END
    ) END AS increase
FROM {{finite_samples}}
GROUP BY instance, metric, status, hour_start
