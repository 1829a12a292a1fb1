-- uses: downsample_users
SELECT build_id, bucket_end, coalesce(n, 0) AS total, coalesce(failed, 0) AS ko, coalesce(n, 0) / 30 AS throughput,
       pct95, active
FROM (
    SELECT build_id, to_timestamp((floor(epoch(ts) / 30) + 1) * 30) AS bucket_end, count(*) AS n,
           count(*) FILTER (status IS DISTINCT FROM 'OK') AS failed,
           trunc(round(quantile_cont(coalesce(response_time, 0), 0.95), 3))::BIGINT AS pct95
    FROM request_samples GROUP BY 1, 2
)
FULL JOIN (SELECT build_id, bucket_end, active FROM downsample_users WHERE width_s = 30) USING (build_id, bucket_end)
