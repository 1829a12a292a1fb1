-- uses: last_builds, sla_backtest
SELECT project_id, simulation, test_type, users, builds, build_id, stored_at,
       (SELECT count(*) FROM comparison_history h WHERE h.build_id = n.build_id) AS summary_rows,
       (SELECT count(*)
        FROM baseline_rows
        SEMI JOIN (FROM comparison_history h WHERE h.build_id = n.build_id) USING (project_id, simulation, env)
       ) AS baseline_size,
       checked, violated, missed_rate
FROM (SELECT *, count(*) OVER (PARTITION BY project_id, simulation, test_type, users) AS builds FROM last_builds) n
JOIN sla_backtest USING (build_id)
WHERE build_rank = 1
