-- uses: issue_candidates, report_routing
SELECT *
FROM issue_candidates JOIN report_routing USING (build_id) JOIN test_runs USING (build_id)
WHERE CASE kind WHEN 'error' THEN send_error WHEN 'degradation' THEN send_degradation ELSE send_thresholds END
