-- uses: build_summary, baseline_degradations
SELECT *, coalesce((20000 * slower + compared) // nullif(2 * compared, 0) / 100, 0) AS degradation_rate
FROM (
    SELECT build_id,
           (project_id, simulation, env) IN (SELECT (project_id, simulation, env) FROM baseline_rows) AS has_baseline,
           (SELECT count(*) FROM build_summary s WHERE s.build_id = r.build_id) AS compared,
           (SELECT count(*) FROM baseline_degradations d WHERE d.build_id = r.build_id) AS slower
    FROM test_runs r
)
