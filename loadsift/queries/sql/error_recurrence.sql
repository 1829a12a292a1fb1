-- uses: error_table_latest
WITH lineages AS (
    SELECT DISTINCT project_id, simulation, env, error_key FROM error_table_latest JOIN test_runs USING (build_id)
), grid AS (
    SELECT build_id, error_key, record_id IS NOT NULL AS here,
           lag(record_id) OVER runs IS NOT NULL AS just_before,
           count(record_id) OVER (runs ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_runs,
           first_value(CASE WHEN record_id IS NOT NULL THEN build_id END IGNORE NULLS) OVER runs AS first_build_id
    FROM test_runs
    JOIN lineages USING (project_id, simulation, env)
    LEFT JOIN error_table_latest USING (build_id, error_key)
    WINDOW runs AS (PARTITION BY project_id, simulation, env, error_key ORDER BY start_time, report_id, build_id)
)
SELECT build_id, error_key,
       CASE WHEN here AND just_before THEN 'persisting' WHEN just_before THEN 'gone'
            WHEN earlier_runs > 0 THEN 'returned' ELSE 'new' END AS state,
       earlier_runs, first_build_id
FROM grid
WHERE here OR just_before
