-- uses: finish_runs, build_summary
SELECT build_id, r.simulation AS test_name, split_part(results_db, '_', 1) AS lg_type, status, description,
       100 AS percentage, trunc(missed_rate)::INT AS missed, f.users AS vusers, f.duration,
       coalesce('{"min": ' || min || ', "max": ' || max || ', "mean": ' || mean || ', "pct50": ' || pct50
                || ', "pct75": ' || pct75 || ', "pct90": ' || pct90 || ', "pct95": ' || pct95
                || ', "pct99": ' || pct99 || '}', '{}') AS response_times
FROM test_runs r
JOIN finish_runs f USING (build_id)
LEFT JOIN (SELECT * FROM build_summary WHERE request_name = 'All' AND method = 'All') USING (build_id)
