-- uses: gate_config, degradation_tally, sla_tally, reporter_settings
SELECT build_id, channel,
       enabled IS TRUE AND (channel = 'engagement' OR check_errors) AS send_error,
       enabled IS TRUE AND CASE WHEN channel = 'engagement' THEN degradation_rate > 0
                                ELSE check_degradation AND degradation_rate > degradation_limit END AS send_degradation,
       enabled IS TRUE AND CASE WHEN channel = 'engagement' THEN missed_rate > 0
                                ELSE check_thresholds AND missed_rate > thresholds_limit END AS send_thresholds
FROM (SELECT build_id, project_id, unnest(['jira', 'ado', 'engagement']) AS channel FROM test_runs)
JOIN gate_config USING (build_id)
JOIN degradation_tally USING (build_id)
JOIN sla_tally USING (build_id)
LEFT JOIN reporter_settings USING (project_id, channel)
