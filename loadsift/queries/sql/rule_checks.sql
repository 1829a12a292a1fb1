-- uses: build_summary, run_totals
-- The checks of the runs (stored = false) and of the stored history (stored = true).
WITH figures AS (
    SELECT *, false AS stored, false AS run_wide FROM build_summary
    UNION ALL BY NAME
    SELECT run_totals.*, project_id, simulation, env, 'all' AS request_name, '' AS method,
           false AS stored, true AS run_wide
    FROM run_totals JOIN test_runs USING (build_id)
    UNION ALL BY NAME
    SELECT *, true AS stored, false AS run_wide FROM comparison_history
)
SELECT stored, build_id, rule_id, request_name, method, target, aggregation, comparison,
       CASE target
           WHEN 'response_time' THEN CASE aggregation
               WHEN 'min' THEN min WHEN 'max' THEN max WHEN 'avg' THEN mean WHEN 'mean' THEN mean
               WHEN 'pct50' THEN pct50 WHEN 'pct75' THEN pct75 WHEN 'pct90' THEN pct90
               WHEN 'pct95' THEN pct95 WHEN 'pct99' THEN pct99 END
           WHEN 'throughput' THEN throughput
           ELSE (20000 * ko + total) // nullif(2 * total, 0) / 100
       END::DOUBLE AS metric,
       value,
       CASE WHEN metric IS NULL OR value IS NULL OR comparison NOT IN ('gte', 'lte', 'gt', 'lt', 'eq') THEN 'unknown'
            WHEN metric > value AND comparison IN ('gte', 'gt') OR metric < value AND comparison IN ('lte', 'lt')
              OR metric = value AND comparison IN ('gte', 'lte', 'eq') THEN 'red'
            ELSE 'green' END AS color
FROM figures
JOIN sla_rules r USING (project_id, simulation, env)
WHERE CASE WHEN run_wide OR scope = 'all' THEN run_wide AND scope = 'all'
           WHEN scope = 'every' THEN NOT EXISTS (
               FROM sla_rules o
               WHERE o.project_id = r.project_id AND o.simulation = r.simulation AND o.env = r.env
                 AND o.target = r.target AND o.scope = request_name AND o.scope NOT IN ('all', 'every'))
           ELSE scope = request_name END
