SELECT build_id,
       (row_number() OVER (PARTITION BY build_id ORDER BY time_ms DESC, request_name, method))::INT AS place,
       request_name, method, samples, time_ms, over_limit,
       time_ms / nullif(sum(time_ms) OVER (PARTITION BY build_id), 0) AS time_share
FROM (
    SELECT build_id, request_name, method, count(*) AS samples, sum(response_time)::BIGINT AS time_ms,
           count(*) FILTER (response_time > 500) AS over_limit
    FROM request_samples WHERE response_time IS NOT NULL AND method <> 'TRANSACTION' GROUP BY ALL
)
QUALIFY place <= 5
