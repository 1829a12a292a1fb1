-- uses: jtl_file_totals, jtl_label_summary
SELECT build_id, lg_id, 'throughput' AS target, 'all' AS scope, throughput AS value, 10 AS threshold, 'req/s' AS unit,
       if(throughput < 10, 'FAILED', 'PASSED') AS status
FROM jtl_file_totals WHERE throughput IS NOT NULL
UNION ALL
SELECT build_id, lg_id, 'error_rate', 'all', error_rate, 5, '%', if(error_rate > 5, 'FAILED', 'PASSED')
FROM jtl_file_totals WHERE error_rate IS NOT NULL
UNION ALL
SELECT build_id, lg_id, 'response_time', request_name, pct95, 500, 'ms', if(pct95 > 500, 'FAILED', 'PASSED')
FROM jtl_label_summary
