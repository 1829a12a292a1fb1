SELECT simulation, build_id, lg_id, request_name, method,
       CASE WHEN status = 'OK' THEN 'OK' ELSE 'KO' END AS status,
       width_s, to_timestamp((floor(epoch(ts) / width_s) + 1) * width_s) AS bucket_end,
       simulation || suffix AS measurement,
       CASE WHEN method = 'TRANSACTION' THEN 'TRANSACTION' ELSE 'REQUEST' END AS sampler_type,
       count(*) AS total, min(ms)::BIGINT AS min, max(ms)::BIGINT AS max,
       trunc(round(quantile_cont(ms, 0.50), 3))::BIGINT AS median,
       trunc(round(quantile_cont(ms, 0.90), 3))::BIGINT AS pct90,
       trunc(round(quantile_cont(ms, 0.95), 3))::BIGINT AS pct95,
       trunc(round(quantile_cont(ms, 0.99), 3))::BIGINT AS pct99,
       count(*) FILTER (status_code LIKE '1%') AS code_1xx,
       count(*) FILTER (status_code LIKE '2%') AS code_2xx,
       count(*) FILTER (status_code LIKE '3%') AS code_3xx,
       count(*) FILTER (status_code LIKE '4%') AS code_4xx,
       count(*) FILTER (status_code LIKE '5%') AS code_5xx,
       count(*) FILTER (NOT regexp_matches(coalesce(status_code, ''), '^[1-5]')) AS code_nan
FROM (
    SELECT *, coalesce(response_time, 0) AS ms, unnest([1, 5, 30, 60, 300, 600]) AS width_s,
           unnest(['_1s', '_5s', '_30s', '_1m', '_5m', '_10m']) AS suffix
    FROM request_samples
)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10
