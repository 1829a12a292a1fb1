-- uses: finish_runs, printed_checks, gate_config
WITH checks AS (
    SELECT *, CASE target WHEN 'response_time' THEN 'ms' WHEN 'throughput' THEN 'req/s' WHEN 'error_rate' THEN '%'
                          ELSE 'None' END AS unit
    FROM printed_checks
), cases AS (
    SELECT build_id, 'Quality gate ' AS suite, 'Quality gate' AS name,
           if(status = 'Failed', 'SLA', 'SLA: ' || description) AS stdout,
           CASE WHEN status = 'Failed' THEN description END AS failure
    FROM finish_runs
    UNION ALL
    SELECT build_id, 'Additional info ', format('Threshold for {}, target - {}', request_name, target),
           format('Value: {} {}. Threshold value: {} {}', shown, unit, value::VARCHAR, unit),
           CASE WHEN color = 'red' THEN format('{} for {} exceeded red threshold of {} {}. Test result - {} {}',
                                               target, request_name, value::VARCHAR, unit, shown, unit) END
    FROM checks
)
SELECT * FROM cases WHERE build_id IN (SELECT build_id FROM gate_config WHERE form <> 'none')
