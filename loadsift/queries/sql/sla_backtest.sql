-- uses: rule_checks
SELECT build_id, count(*) FILTER (color IN ('red', 'green')) AS checked, count(*) FILTER (color = 'red') AS violated,
       coalesce((20000 * violated + checked) // nullif(2 * checked, 0) / 100, 0) AS missed_rate
FROM (SELECT DISTINCT build_id FROM comparison_history)
LEFT JOIN (SELECT * FROM rule_checks WHERE stored) USING (build_id)
GROUP BY build_id
