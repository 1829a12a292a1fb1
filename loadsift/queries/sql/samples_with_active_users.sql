SELECT s.*, u.active
FROM request_samples s
ASOF JOIN (SELECT build_id, lg_id, ts, max(active) AS active FROM user_samples WHERE active IS NOT NULL GROUP BY ALL) u
    ON s.build_id = u.build_id AND s.lg_id = u.lg_id AND s.ts >= u.ts
WHERE response_time IS NOT NULL
