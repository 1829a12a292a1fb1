-- uses: build_summary
WITH runs AS (
    SELECT * FROM build_summary SEMI JOIN baseline_rows USING (project_id, simulation, env)
), expected AS (
    SELECT r.build_id, b.* EXCLUDE (build_id)
    FROM (SELECT DISTINCT build_id, project_id, simulation, env FROM runs) r
    JOIN baseline_rows b USING (project_id, simulation, env)
    QUALIFY row_number() OVER (PARTITION BY r.build_id, request_name, method ORDER BY ts DESC, b.build_id DESC) = 1
)
SELECT build_id, request_name, method,
       CASE WHEN b.total IS NULL THEN 'new' WHEN r.total IS NULL THEN 'gone' ELSE 'both' END AS state,
       r.pct95, b.pct95 AS baseline_pct95, r.pct95 - b.pct95 AS pct95_delta,
       r.throughput - b.throughput AS throughput_delta,
       100 * r.ko / nullif(r.total, 0) - 100 * b.ko / nullif(b.total, 0) AS error_rate_delta
FROM runs r FULL JOIN expected b USING (build_id, request_name, method)
