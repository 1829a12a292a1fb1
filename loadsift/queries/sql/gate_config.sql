WITH gates AS (
    SELECT build_id, (CASE WHEN json_valid(quality_gate) THEN quality_gate ELSE '{}' END)::JSON AS g FROM test_runs
), forms AS (
    SELECT *,
           CASE WHEN json_type(g, '$.error_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND json_type(g, '$.degradation_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND json_type(g, '$.missed_thresholds') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'rates'
                WHEN 'OBJECT' IN (json_type(g, '$.SLA'), json_type(g, '$.baseline'), json_type(g, '$.settings'))
                    THEN 'flags'
                ELSE 'none' END AS form,
           try_cast(g ->> '$.error_rate' AS DOUBLE) AS errors,
           try_cast(g ->> '$.degradation_rate' AS DOUBLE) AS degradation,
           try_cast(g ->> '$.missed_thresholds' AS DOUBLE) AS thresholds,
           try_cast((g -> '$.settings.per_request_results.percentage_of_failed_requests')::VARCHAR AS DOUBLE) AS shared
    FROM gates
)
SELECT build_id, form,
       if(form = 'rates', errors <> -1,
          (g -> '$.settings.summary_results.check_error_rate')::VARCHAR IS NOT DISTINCT FROM 'true') AS check_errors,
       if(form = 'rates', degradation <> -1, (g -> '$.baseline.checked')::VARCHAR IS NOT DISTINCT FROM 'true')
           AS check_degradation,
       if(form = 'rates', thresholds <> -1, (g -> '$.SLA.checked')::VARCHAR IS NOT DISTINCT FROM 'true')
           AS check_thresholds,
       CASE form WHEN 'rates' THEN errors END AS error_limit,
       CASE form WHEN 'rates' THEN degradation WHEN 'flags' THEN coalesce(shared, 20) ELSE 20 END AS degradation_limit,
       CASE form WHEN 'rates' THEN thresholds WHEN 'flags' THEN coalesce(shared, 20) ELSE 50 END AS thresholds_limit
FROM forms
