SELECT build_id, request_name, method, count(*) AS total,
       count(*) FILTER (status = 'OK') AS ok, count(*) FILTER (status = 'KO') AS ko,
       min(response_time)::BIGINT AS min, max(response_time)::BIGINT AS max, avg(response_time) AS mean,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM request_samples
WHERE response_time IS NOT NULL
GROUP BY 1, 2, 3
