SELECT run_id, records_in, records_out,
    (records_in < 100)::BIGINT + (records_out = 0)::BIGINT AS failed_checks,
    if(failed_checks > 0, 'success', 'skipped') AS heal_status,
    greatest(failed_checks, 1) AS actions,
    2::BIGINT AS events
FROM {{run_counts}}
