-- uses: routed_candidates, reporter_settings
SELECT build_id, kind, error_key, project_id, issue_hash, title, matches, 'Major' AS priority, issue_type, assignee,
       [issue_hash, env, test_type] || labels AS labels
FROM (
    SELECT *, (
        SELECT count(*) FROM tracker_issues i
        WHERE i.tracker = 'jira' AND i.project_id = c.project_id AND i.summary = c.title
          AND list_contains(i.labels, c.issue_hash)
    ) AS matches
    FROM routed_candidates c WHERE channel = 'jira'
)
JOIN reporter_settings USING (project_id, channel)
QUALIFY matches > 1 OR matches = 0
    AND row_number() OVER (PARTITION BY project_id, issue_hash, title ORDER BY report_id, error_key, build_id) = 1
