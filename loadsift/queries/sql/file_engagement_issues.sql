-- uses: routed_candidates
SELECT project_id, issue_hash, build_id, report_id, kind, error_key, title, 'High' AS severity, 'Issue' AS issue_type,
       'backend_performance' AS source, p.engagement.id AS engagement
FROM routed_candidates c JOIN project_settings p USING (project_id)
WHERE channel = 'engagement' AND NOT EXISTS (
    FROM tracker_issues i
    WHERE i.tracker = 'engagement' AND i.project_id = c.project_id AND i.source_id = c.issue_hash AND i.status = 'Open')
QUALIFY row_number() OVER (PARTITION BY project_id, issue_hash ORDER BY report_id, error_key, build_id) = 1
