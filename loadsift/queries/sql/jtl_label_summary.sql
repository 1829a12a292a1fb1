-- uses: read_jtl_files
SELECT build_id, lg_id, request_name, count(*) FILTER (r.ok) AS ok, count(*) FILTER (NOT r.ok) AS ko,
       trunc(round(quantile_cont(response_time, 0.95), 3))::BIGINT AS pct95
FROM read_jtl_files r
WHERE kind = 'sample'
GROUP BY 1, 2, 3
