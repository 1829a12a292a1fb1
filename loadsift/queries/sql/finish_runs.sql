-- uses: build_summary, degradation_tally, sla_tally, gate_config
SELECT build_id, coalesce(users, 0) AS users, coalesce(duration, 0) AS duration, coalesce(total, 0) AS total,
       degradation_rate, checked, missed_rate,
       CASE WHEN checked = 0 THEN 'Finished'
            WHEN check_thresholds AND missed_rate > thresholds_limit THEN 'Failed' ELSE 'Success' END AS status,
       replace(CASE status
           WHEN 'Finished' THEN 'Test is finished'
           WHEN 'Failed' THEN 'Missed more then ' || thresholds_limit || '% thresholds'
           ELSE 'Successfully met more than ' || (100 - if(check_thresholds, thresholds_limit, 20)) || '% of thresholds'
       END, '.0%', '%') AS description
FROM gate_config
JOIN degradation_tally USING (build_id)
JOIN sla_tally USING (build_id)
LEFT JOIN (SELECT * FROM build_summary WHERE request_name = 'All' AND method = 'All') USING (build_id)
