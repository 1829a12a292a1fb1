-- uses: routed_candidates
SELECT project_id, issue_hash, build_id, kind, error_key, short_title AS title,
       ['Performance', CASE kind WHEN 'error' THEN 'Error' WHEN 'degradation' THEN 'Baseline' ELSE 'Thresholds' END,
        env, test_type, results_db] AS tags
FROM routed_candidates c
WHERE channel = 'ado' AND NOT EXISTS (
    FROM tracker_issues i
    WHERE i.tracker = 'ado' AND i.project_id = c.project_id AND contains(i.description, c.issue_hash))
QUALIFY row_number() OVER (PARTITION BY project_id, issue_hash ORDER BY report_id, error_key, build_id) = 1
