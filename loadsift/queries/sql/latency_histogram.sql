SELECT *, sum(samples) OVER (PARTITION BY build_id, request_name, method ORDER BY bin_from)
          / sum(samples) OVER (PARTITION BY build_id, request_name, method) AS cumulative_share
FROM (
    SELECT build_id, request_name, method,
           CASE WHEN response_time < 1 THEN 0 ELSE 1::BIGINT << (length(bin(response_time)) - 1) END AS bin_from,
           count(*) AS samples, count(*) FILTER (status IS DISTINCT FROM 'OK') AS ko
    FROM request_samples WHERE response_time IS NOT NULL GROUP BY ALL
)
