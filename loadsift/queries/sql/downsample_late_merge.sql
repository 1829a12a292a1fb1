SELECT simulation, build_id, lg_id, request_name, method,
       CASE WHEN status = 'OK' THEN 'OK' ELSE 'KO' END AS status,
       to_timestamp((floor(epoch(ts) / 60) + 1) * 60) AS bucket_end,
       CASE WHEN bool_and(late) THEN 'insert' ELSE 'update' END AS action,
       count(*) FILTER (late) AS late_rows,
       count(*) FILTER (NOT late) AS total_before,
       trunc(round(quantile_cont(ms, 0.95) FILTER (NOT late), 3))::BIGINT AS pct95_before,
       count(*) AS total,
       trunc(round(quantile_cont(ms, 0.95), 3))::BIGINT AS pct95
FROM (
    SELECT *, coalesce(response_time, 0) AS ms, epoch_us(stored_at) - epoch_us(ts) > 60000000 AS late
    FROM request_samples
)
GROUP BY 1, 2, 3, 4, 5, 6, 7
HAVING bool_or(late)
