-- uses: notification_events, quality_gate_checks, two_level_tally, gate_config, build_summary
WITH verdicts AS (
    SELECT build_id, run_status,
           list(message ORDER BY list_position(['Error rate', 'Baseline', 'SLA'], check_type))
               FILTER (status = 'Failed') AS reasons
    FROM quality_gate_checks GROUP BY 1, 2
)
SELECT build_id, task_id, user_list, test, e.test_type, e.env, e.users,
       coalesce(run_status, 'Finished') AS status, coalesce(reasons, []) AS reasons_to_fail_report,
       degradation_rate AS performance_degradation_rate, coalesce(t.missed_rate, 0) AS missed_threshold_rate,
       e.degradation_limit AS performance_degradation_rate_qg, e.thresholds_limit AS missed_thresholds_qg,
       if(form = 'none', '{}', quality_gate) AS quality_gate_config, total, ko, throughput, mean, pct95
FROM notification_events e JOIN test_runs USING (build_id) JOIN gate_config USING (build_id)
LEFT JOIN verdicts USING (build_id) LEFT JOIN two_level_tally t USING (build_id)
LEFT JOIN (SELECT * FROM build_summary WHERE request_name = 'All' AND method = 'All') USING (build_id)
