-- uses: sla_checks
SELECT build_id, count(*) FILTER (color IN ('red', 'green')) AS checked, count(*) FILTER (color = 'red') AS violated,
       count(*) FILTER (color = 'unknown') AS "unknown",
       coalesce((20000 * violated + checked) // nullif(2 * checked, 0) / 100, 0) AS missed_rate
FROM test_runs LEFT JOIN sla_checks USING (build_id)
GROUP BY build_id
