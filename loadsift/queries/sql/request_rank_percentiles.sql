SELECT build_id, request_name, method, n AS total, t[1] AS min, t[n] AS max, list_sum(t) / n AS mean,
       t[floor(n * 0.50 + 0.5)::BIGINT] AS pct50,
       t[floor(n * 0.75 + 0.5)::BIGINT] AS pct75,
       t[floor(n * 0.90 + 0.5)::BIGINT] AS pct90,
       t[floor(n * 0.95 + 0.5)::BIGINT] AS pct95,
       t[floor(n * 0.99 + 0.5)::BIGINT] AS pct99
FROM (
    SELECT build_id, request_name, method, count(*) AS n, list(response_time::BIGINT ORDER BY response_time) AS t
    FROM request_samples WHERE response_time IS NOT NULL GROUP BY ALL
)
