-- uses: finish_runs, gate_config, reporter_settings
SELECT build_id, email.task_id AS task_id, email.recipients AS user_list, simulation AS test, test_type, env,
       'api' AS notification_type, users, status, degradation_rate, missed_rate,
       CASE WHEN check_errors THEN error_limit END AS error_limit,
       CASE WHEN check_degradation THEN degradation_limit END AS degradation_limit,
       CASE WHEN check_thresholds THEN thresholds_limit END AS thresholds_limit
FROM test_runs
JOIN finish_runs USING (build_id)
JOIN gate_config USING (build_id)
JOIN project_settings USING (project_id)
WHERE project_id IN (SELECT project_id FROM reporter_settings WHERE channel = 'email' AND enabled)
