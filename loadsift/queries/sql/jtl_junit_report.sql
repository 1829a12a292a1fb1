-- uses: jtl_label_summary, jtl_limit_checks
SELECT build_id, lg_id, 'Functional errors ' AS suite, request_name AS name,
       'PASSED: ' || ok || if(ko = 0, '', '. FAILED: ' || ko) AS stdout, 'FAILED: ' || ko AS stderr,
       CASE WHEN ko > 0 THEN 'Request failed ' || ko || ' times' END AS failure
FROM jtl_label_summary
UNION ALL
SELECT build_id, lg_id, 'Thresholds ', format('Threshold for {}, target - {}', scope, target),
       format('Value: {} {}. Threshold value: {} {}', shown, unit, threshold, unit), NULL,
       CASE WHEN status = 'FAILED' THEN format(
           '{} for {} exceeded threshold of {} {}. Test result - {} {}', target, scope, threshold, unit, shown, unit
       ) END
FROM (SELECT *, if(target = 'response_time', value::BIGINT::VARCHAR, value::VARCHAR) AS shown FROM jtl_limit_checks)
