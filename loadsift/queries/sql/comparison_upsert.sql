-- uses: build_summary
SELECT build_id, coalesce(end_time, start_time) AS ts, request_name, method, 'new' AS origin,
       build_summary.* EXCLUDE (build_id, request_name, method)
FROM build_summary JOIN test_runs USING (build_id)
UNION ALL BY NAME
SELECT *, 'stored' AS origin FROM comparison_history ANTI JOIN build_summary USING (build_id)
