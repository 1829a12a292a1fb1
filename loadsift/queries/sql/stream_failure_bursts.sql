WITH failed AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY build_id ORDER BY ts)) > 5000000 AS starts
    FROM request_samples WHERE status IS DISTINCT FROM 'OK'
)
SELECT build_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS failures,
       count(*) FILTER (status_code LIKE '5%') AS server_errors, count(DISTINCT request_name) AS requests
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY build_id ORDER BY ts) AS burst FROM failed)
GROUP BY build_id, burst
HAVING count(*) >= 10
