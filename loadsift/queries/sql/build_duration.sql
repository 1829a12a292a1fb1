WITH timed AS (
    SELECT *, min(ts) OVER (PARTITION BY build_id) AS start FROM request_samples WHERE response_time IS NOT NULL
), builds AS (
    SELECT build_id, count(*) AS total, min(ts) AS first_ts, max(ts) AS last_ts,
           (max(response_time) FILTER (ts = start))::BIGINT AS first_response_time
    FROM timed GROUP BY build_id
)
SELECT *,
       (floor(epoch(last_ts)) - floor(epoch(first_ts)) + trunc(first_response_time / 1000))::BIGINT AS duration,
       sign(duration) * ((2000 * total + abs(duration)) // nullif(2 * abs(duration), 0)) / 1000 AS throughput
FROM builds
