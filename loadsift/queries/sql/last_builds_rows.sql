-- uses: last_builds
SELECT b.project_id, b.simulation, b.test_type, b.users, build_id, ts, request_name, method, build_rank, env,
       total, ko, throughput, mean, pct50, pct95, pct99
FROM last_builds b JOIN comparison_history USING (build_id)
