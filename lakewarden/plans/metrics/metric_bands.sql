WITH numbered AS (
    SELECT *, if(value < 1, 'green', 'red') AS band,
        count(*) FILTER ((value < 1) <> (previous < 1)) OVER (PARTITION BY instance ORDER BY ts)
            AS changes
    FROM {{finite_samples}}
    WHERE metric = 'quality_failures_total' AND status IS NULL
)
SELECT instance, min(ts) AS first_ts, max(ts) AS last_ts, band, count(*) AS samples,
    max(value) AS max_value
FROM numbered
GROUP BY instance, changes, band
