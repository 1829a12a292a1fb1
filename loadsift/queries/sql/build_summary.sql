-- uses: build_duration, build_user_count
WITH grouped AS (
    SELECT * FROM request_samples WHERE request_name <> 'All' OR method <> 'All'
    UNION ALL
    SELECT * REPLACE ('All' AS request_name, 'All' AS method) FROM request_samples
)
SELECT build_id, request_name, method, project_id, test_runs.simulation, env, test_type, users, duration,
       count(*) AS total,
       count(*) FILTER (status = 'OK') AS ok,
       count(*) FILTER (status = 'KO') AS ko,
       count(*) FILTER (status_code LIKE '1%') AS code_1xx,
       count(*) FILTER (status_code LIKE '2%') AS code_2xx,
       count(*) FILTER (status_code LIKE '3%') AS code_3xx,
       count(*) FILTER (status_code LIKE '4%') AS code_4xx,
       count(*) FILTER (status_code LIKE '5%') AS code_5xx,
       count(*) FILTER (NOT regexp_matches(coalesce(status_code, ''), '[1-5]')) AS code_nan,
       sign(duration) * ((2000 * count(*) + abs(duration)) // nullif(2 * abs(duration), 0)) / 1000 AS throughput,
       min(response_time)::DOUBLE AS min,
       max(response_time)::DOUBLE AS max,
       sign(sum(response_time)) * ((200 * abs(sum(response_time)) + count(*)) // (2 * count(*))) / 100 AS mean,
       trunc(round(quantile_cont(response_time, 0.50), 3))::BIGINT AS pct50,
       trunc(round(quantile_cont(response_time, 0.75), 3))::BIGINT AS pct75,
       trunc(round(quantile_cont(response_time, 0.90), 3))::BIGINT AS pct90,
       trunc(round(quantile_cont(response_time, 0.95), 3))::BIGINT AS pct95,
       trunc(round(quantile_cont(response_time, 0.99), 3))::BIGINT AS pct99
FROM grouped
JOIN test_runs USING (build_id)
JOIN (SELECT build_id, duration FROM build_duration) USING (build_id)
JOIN build_user_count USING (build_id)
WHERE response_time IS NOT NULL
GROUP BY build_id, request_name, method, project_id, test_runs.simulation, env, test_type, users, duration
