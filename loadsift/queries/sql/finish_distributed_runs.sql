-- uses: finish_runs, error_table_latest, file_jira_issues, file_ado_issues, file_engagement_issues, notification_events
SELECT report_id, build_id, status,
       (SELECT count(*) FROM error_table_latest e WHERE e.build_id = r.build_id) AS error_keys,
       (SELECT coalesce(sum(error_count), 0)::BIGINT FROM error_table_latest e WHERE e.build_id = r.build_id)
           AS error_total,
       (SELECT count(*) FROM file_jira_issues i WHERE i.build_id = r.build_id) AS jira_issues,
       (SELECT count(*) FROM file_ado_issues i WHERE i.build_id = r.build_id) AS ado_issues,
       (SELECT count(*) FROM file_engagement_issues i WHERE i.build_id = r.build_id) AS engagement_issues,
       build_id IN (SELECT build_id FROM notification_events) AS notified
FROM test_runs r JOIN finish_runs USING (build_id)
