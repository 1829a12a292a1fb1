WITH buckets AS (
    SELECT build_id, floor(epoch(ts) / 5)::BIGINT AS bucket, count(*) AS n,
           trunc(round(quantile_cont(coalesce(response_time, 0), 0.95), 3))::BIGINT AS pct95,
           20 * count(*) FILTER (status IS DISTINCT FROM 'OK') > count(*) AS failing
    FROM request_samples GROUP BY 1, 2
), breaches AS (
    SELECT *, lag(bucket) OVER (PARTITION BY build_id ORDER BY bucket) IS DISTINCT FROM bucket - 1 AS starts
    FROM buckets WHERE pct95 > 500 OR failing
)
SELECT build_id, to_timestamp(min(bucket) * 5) AS period_start, to_timestamp(max(bucket) * 5 + 5) AS period_end,
       count(*) FILTER (pct95 > 500) AS slow_buckets, count(*) FILTER (failing) AS failing_buckets,
       sum(n)::BIGINT AS samples, max(pct95) AS worst_pct95
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY build_id ORDER BY bucket) AS period FROM breaches)
GROUP BY build_id, period
