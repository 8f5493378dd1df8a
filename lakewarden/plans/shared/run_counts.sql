-- Every requested run with the counts that the sales job reports for it.
SELECT r.*,
    (SELECT count(*) FROM raw_orders o WHERE o.run_id = r.run_id) AS records_in,
    coalesce(g.silver_rows, 0) AS silver_rows,
    coalesce(g.records_out, 0) AS records_out,
    coalesce(g.dated_days, 0) AS dated_days
FROM run_requests r
LEFT JOIN (
    SELECT run_id, sum(total_orders)::BIGINT AS silver_rows, count(*) AS records_out,
        count(sale_date) AS dated_days
    FROM {{gold}}
    GROUP BY run_id
) g USING (run_id)
