-- uses: samples_with_active_users
WITH sums AS (
    SELECT build_id, request_name, method, count(*) AS n, sum(x) AS sx, sum(y) AS sy,
           n * sum(x * x) - sx * sx AS xx, n * sum(x * y) - sx * sy AS xy, n * sum(y * y) - sy * sy AS yy
    FROM (SELECT *, active::HUGEINT AS x, response_time::HUGEINT AS y FROM samples_with_active_users)
    WHERE status = 'OK' GROUP BY 1, 2, 3
)
SELECT build_id, request_name, method, n AS samples, xy / xx AS slope, (sy - slope * sx) / n AS intercept,
       slope * xy / nullif(yy, 0) AS r2,
       CASE WHEN slope > 0.001 AND intercept < 500 THEN (500 - intercept) / slope END AS users_at_limit
FROM sums
WHERE n >= 30 AND xx > 0
