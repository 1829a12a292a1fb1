-- uses: sla_checks
WITH levels AS (
    SELECT c.* EXCLUDE (color),
           unnest(['red', 'yellow']) AS color, unnest([coalesce(r.value, red), yellow]) AS threshold
    FROM sla_checks c JOIN sla_rules r USING (rule_id)
), findings AS (
    SELECT * FROM levels
    WHERE CASE comparison WHEN 'gte' THEN metric >= threshold WHEN 'lte' THEN metric <= threshold
                          WHEN 'gt' THEN metric > threshold WHEN 'lt' THEN metric < threshold
                          WHEN 'eq' THEN metric = threshold END
    QUALIFY color = min(color) OVER (PARTITION BY build_id, rule_id, request_name, method)
)
SELECT build_id,
       (row_number() OVER (PARTITION BY build_id ORDER BY color DESC, request_name, method, rule_id))::INT
           AS finding_no,
       rule_id, request_name, method, target, metric, threshold, color
FROM findings
