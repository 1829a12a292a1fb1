-- uses: sla_checks, sla_two_level_findings
WITH judged AS (
    SELECT build_id, count(*) AS checked
    FROM sla_checks c JOIN sla_rules r USING (rule_id)
    WHERE metric IS NOT NULL AND r.comparison IN ('gte', 'lte', 'gt', 'lt', 'eq')
      AND coalesce(r.value, red, yellow) IS NOT NULL
    GROUP BY build_id
), findings AS (
    SELECT *, CASE target WHEN 'throughput' THEN 'RPS' WHEN 'response_time' THEN 'ms' ELSE '%' END AS unit,
           if(target = 'response_time' AND metric = trunc(metric), metric::BIGINT::VARCHAR, metric::VARCHAR) AS shown
    FROM sla_two_level_findings
), sections AS (
    SELECT build_id, color, 'The following ' || color || ' thresholds were exceeded:' AS heading,
           list(format('"{}" {} {} with value {} {} exceeded threshold of {} {}',
                       request_name, target, unit, shown, unit, threshold::VARCHAR, unit) ORDER BY finding_no) AS lines
    FROM findings GROUP BY 1, 2
), texts AS (
    SELECT build_id,
           'Percentage of requests exceeding the threshold was '
               || (20000 * sum(len(lines)) + checked) // (2 * checked) / 100 || '%.' AS rate,
           string_agg('h3. ' || heading || e'\n' || array_to_string(lines, e'\n') || e'\n', '' ORDER BY color DESC)
               AS wiki_lists,
           string_agg('<h2>' || heading || '</h2>' || array_to_string(lines, '<br>') || '<br>', '' ORDER BY color DESC)
               AS html_lists
    FROM sections JOIN judged USING (build_id) GROUP BY build_id, checked
)
SELECT build_id,
       '{panel:title=Missed thresholds in test: ' || simulation
           || e'|borderStyle=solid|borderColor=#ccc|titleBGColor=#23b7c9|bgColor=#d7f0f3} \n'
           || '{color:red}' || rate || e'{color} \n' || wiki_lists || '{panel}' AS wiki,
       rate || ' <br>' || html_lists || '<br><strong>Issue hash: </strong>'
           || sha256(simulation || ' missed thresholds') AS html
FROM texts JOIN test_runs USING (build_id)
