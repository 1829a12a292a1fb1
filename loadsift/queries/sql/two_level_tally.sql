-- uses: sla_checks, sla_two_level_findings
SELECT build_id, (20000 * coalesce(findings, 0) + checked) // (2 * checked) / 100 AS missed_rate
FROM (
    SELECT build_id, count(*) AS checked
    FROM sla_checks c JOIN sla_rules r USING (rule_id)
    WHERE metric IS NOT NULL AND r.comparison IN ('gte', 'lte', 'gt', 'lt', 'eq')
      AND coalesce(r.value, red, yellow) IS NOT NULL
    GROUP BY build_id
) LEFT JOIN (SELECT build_id, count(*) AS findings FROM sla_two_level_findings GROUP BY build_id) USING (build_id)
