-- uses: poll_high_water_marks
WITH polls AS (
    SELECT *, min(poll_at) OVER (PARTITION BY build_id, lg_id) AS first_poll
    FROM poll_high_water_marks WHERE source = 'requests'
), fresh_rows AS (
    SELECT *, coalesce(response_time, 0) AS ms, unnest([1, 5, 30]) AS width_s
    FROM (SELECT *, to_timestamp((floor(epoch(stored_at) / 60) + 1) * 60) AS poll_at FROM request_samples)
    JOIN polls USING (build_id, lg_id, poll_at)
    WHERE previous_mark IS NULL OR ts > previous_mark
)
SELECT build_id, lg_id, poll_at, request_name, method, CASE WHEN status = 'OK' THEN 'OK' ELSE 'KO' END AS status,
       width_s, to_timestamp((floor(epoch(ts) / width_s) + 1) * width_s) AS bucket_end,
       (1 + (epoch(poll_at) - epoch(first_poll))::BIGINT // 60 % 10)::INT AS iteration,
       strftime(make_timestamp(((floor(epoch(ts) / width_s) + 1) * width_s)::BIGINT * 1000000), '%Y-%m-%dT%H:%M:%SZ')
           AS label,
       count(*) AS total, min(ms)::BIGINT AS min, max(ms)::BIGINT AS max,
       trunc(round(quantile_cont(ms, 0.50), 3))::BIGINT AS median,
       trunc(round(quantile_cont(ms, 0.95), 3))::BIGINT AS pct95
FROM fresh_rows
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10
