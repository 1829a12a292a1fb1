-- uses: build_summary
WITH times AS (
    SELECT build_id, count(*) AS n, sum(response_time) AS time_sum,
           list(response_time::BIGINT ORDER BY response_time) AS t
    FROM request_samples WHERE response_time IS NOT NULL GROUP BY build_id
), sums AS (
    SELECT build_id, round(sum(throughput::DECIMAL(18, 3)), 2)::DOUBLE AS throughput,
           sum(ko)::BIGINT AS ko, sum(total)::BIGINT AS total,
           max(throughput) FILTER (request_name = 'All' AND method = 'All') AS true_throughput
    FROM build_summary GROUP BY build_id
)
SELECT build_id, t[1] AS min, t[n] AS max, (sign(time_sum) * ((2 * abs(time_sum) + n) // (2 * n)))::BIGINT AS mean,
       t[floor(n * 0.5 + 0.5)::BIGINT] AS pct50, t[floor(n * 0.95 + 0.5)::BIGINT] AS pct95,
       throughput, ko, total, true_throughput
FROM times JOIN sums USING (build_id)
