-- Distinct finite samples with the value before them in their series.
SELECT *, lag(value) OVER (PARTITION BY instance, metric, status ORDER BY ts) AS previous
FROM (SELECT DISTINCT * FROM metric_samples WHERE isfinite(value))
