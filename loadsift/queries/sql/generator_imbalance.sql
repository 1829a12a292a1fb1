WITH with_peers AS (
    SELECT build_id, lg_id, response_time, count(*) OVER (PARTITION BY build_id) AS build_samples,
           (sum(response_time) OVER request - sum(response_time) OVER own)
           / nullif(count(*) OVER request - count(*) OVER own, 0) AS peer_time
    FROM request_samples WHERE status = 'OK' AND response_time IS NOT NULL
    WINDOW request AS (PARTITION BY build_id, request_name, method),
           own AS (PARTITION BY build_id, request_name, method, lg_id)
)
SELECT build_id, lg_id, count(*) AS samples, count(*) / max(build_samples) AS share, count(peer_time) AS compared,
       sum(response_time) FILTER (peer_time IS NOT NULL) / nullif(fsum(peer_time), 0) AS slowdown,
       coalesce(slowdown > 1.5, false) AS suspect
FROM with_peers
GROUP BY build_id, lg_id
