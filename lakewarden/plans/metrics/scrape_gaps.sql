WITH scrapes AS (
    SELECT instance, ts AS last_seen_at,
        lead(ts) OVER (PARTITION BY instance ORDER BY ts) AS resumed_at
    FROM (SELECT DISTINCT instance, ts FROM metric_samples WHERE isfinite(value))
), measured AS (
    SELECT *, (epoch_us(coalesce(resumed_at, (SELECT max(ts) FROM metric_samples)))
        - epoch_us(last_seen_at)) / 1e6 AS gap_seconds
    FROM scrapes
)
SELECT * FROM measured WHERE gap_seconds > 22.5
