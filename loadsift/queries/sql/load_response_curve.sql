-- uses: samples_with_active_users
SELECT build_id, lg_id, active, count(*) AS samples, count(*) FILTER (status IS DISTINCT FROM 'OK') AS ko,
       avg(response_time) AS mean, trunc(round(quantile_cont(response_time, 0.95), 3))::BIGINT AS pct95
FROM samples_with_active_users
GROUP BY 1, 2, 3
