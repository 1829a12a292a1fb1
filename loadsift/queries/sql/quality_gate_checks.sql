-- uses: build_summary, gate_config, degradation_tally, two_level_tally
WITH gated AS (
    SELECT * FROM gate_config JOIN build_summary USING (build_id) WHERE request_name = 'All' AND method = 'All'
), rates AS (
    SELECT build_id, 'Error rate' AS check_type, (20000 * ko + total) // (2 * total) / 100 AS rate,
           coalesce(error_limit, 5) AS rate_limit
    FROM gated WHERE check_errors
    UNION ALL
    SELECT build_id, 'Baseline', degradation_rate, degradation_limit
    FROM gated JOIN degradation_tally USING (build_id) WHERE check_degradation AND has_baseline
    UNION ALL
    SELECT build_id, 'SLA', missed_rate, thresholds_limit
    FROM gated JOIN two_level_tally USING (build_id) WHERE check_thresholds
)
SELECT *, if(rate > rate_limit, 'Failed', 'Success') AS status,
       CASE WHEN check_type = 'Baseline'
                THEN 'Test performance degradation is ' || rate || '% compared to the baseline.'
            WHEN check_type = 'SLA' THEN 'Percentage of requests exceeding the threshold was ' || rate || '%.'
            WHEN rate > rate_limit
                THEN 'error_rate for all exceeded threshold of ' || rate_limit || ' %. Test result - ' || rate || ' %'
            ELSE 'Value: ' || rate || ' %. Threshold value: ' || rate_limit || ' %' END AS message,
       if(bool_or(rate > rate_limit) OVER (PARTITION BY build_id), 'Failed', 'Success') AS run_status
FROM rates
