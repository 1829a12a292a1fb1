-- uses: error_table_latest, baseline_degradations, degradation_tally, sla_checks, sla_tally
WITH sections AS (
    SELECT build_id, 'Functional errors' AS section, build_id IN (SELECT build_id FROM error_table_latest) AS failed
    FROM test_runs
    UNION ALL
    SELECT build_id, 'Compare to baseline', degradation_rate > 20 FROM degradation_tally
    UNION ALL
    SELECT build_id, 'Compare with thresholds', missed_rate > 50 FROM sla_tally
), steps AS (
    SELECT build_id, 'Functional errors' AS section, error_count,
           if(method = 'undefined' OR response_code = 'undefined', request_name,
              concat_ws(' ', request_name, method, response_code)) AS step
    FROM error_table_latest
    UNION ALL
    SELECT build_id, 'Compare to baseline', NULL,
           format('"{}" reached {} ms by pct95. Baseline {} ms.', request_name, metric, baseline)
    FROM baseline_degradations
    UNION ALL
    SELECT build_id, 'Compare with thresholds', NULL, format('red threshold for  "{}"', request_name)
    FROM sla_checks WHERE color = 'red'
)
SELECT build_id, NULL::VARCHAR AS parent, section AS name, if(failed, 'SUITE', 'STEP') AS item_type,
       if(failed, 'FAILED', 'PASSED') AS status, NULL::BIGINT AS error_count
FROM sections
UNION ALL
SELECT build_id, section, step, 'STEP', 'FAILED', error_count
FROM steps JOIN sections USING (build_id, section) WHERE failed
