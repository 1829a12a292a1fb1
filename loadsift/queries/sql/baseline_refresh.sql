-- uses: finish_runs, build_summary
WITH chosen AS (
    SELECT build_id, project_id, simulation, env, start_time
    FROM test_runs JOIN finish_runs USING (build_id)
    WHERE status = 'Success' AND NOT contains(build_id, 'audit_' || simulation || '_')
    QUALIFY row_number() OVER (
        PARTITION BY project_id, simulation, env ORDER BY start_time DESC, report_id DESC, build_id) = 1
)
SELECT project_id, simulation, env, build_id, start_time AS ts, request_name, method, 'new' AS origin,
       users, total, ko, throughput, pct95
FROM build_summary JOIN chosen USING (build_id, project_id, simulation, env)
UNION ALL
SELECT project_id, simulation, env, build_id, ts, request_name, method, 'stored', users, total, ko, throughput, pct95
FROM baseline_rows ANTI JOIN chosen USING (project_id, simulation, env)
