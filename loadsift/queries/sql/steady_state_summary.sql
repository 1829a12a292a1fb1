WITH plateaus AS (
    SELECT build_id, lg_id, min(ts) AS since, max(ts) AS until
    FROM (FROM user_samples QUALIFY active > 0 AND active >= 0.9 * max(active) OVER (PARTITION BY build_id, lg_id))
    GROUP BY 1, 2
)
SELECT build_id, request_name, method, count(*) AS samples, count(*) FILTER (status IS DISTINCT FROM 'OK') AS ko,
       avg(response_time) AS mean,
       trunc(round(quantile_cont(response_time, 0.5), 3))::BIGINT AS pct50,
       trunc(round(quantile_cont(response_time, 0.95), 3))::BIGINT AS pct95,
       trunc(round(quantile_cont(response_time, 0.99), 3))::BIGINT AS pct99
FROM request_samples JOIN plateaus USING (build_id, lg_id)
WHERE response_time IS NOT NULL AND ts BETWEEN since AND until
GROUP BY 1, 2, 3
