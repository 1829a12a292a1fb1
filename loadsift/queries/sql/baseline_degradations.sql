-- uses: build_summary
SELECT s.build_id, request_name, s.method, b.build_id AS baseline_build_id, b.ts AS baseline_ts,
       b.method AS baseline_method, 'response_time' AS target, s.pct95 AS metric, b.pct95 AS baseline
FROM build_summary s
JOIN baseline_rows b USING (project_id, simulation, env, request_name)
WHERE s.pct95 > b.pct95
