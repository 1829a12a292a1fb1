-- uses: printed_checks, sla_tally, issue_candidates
WITH violations AS (
    SELECT *, CASE target WHEN 'throughput' THEN 'RPS' WHEN 'response_time' THEN 'ms' ELSE '%' END AS unit
    FROM printed_checks WHERE color = 'red'
), texts AS (
    SELECT build_id, 'The following red thresholds were exceeded:' AS heading,
           'Percentage of requests exceeding the threshold was ' || missed_rate || '%.' AS rate,
           list(format('"{}" {} {} with value {} {} exceeded threshold of {} {}',
                       request_name, target, unit, shown, unit, value::VARCHAR, unit)
                ORDER BY request_name, method, rule_id) AS lines
    FROM violations JOIN sla_tally USING (build_id) GROUP BY 1, 2, 3
)
SELECT build_id,
       '{panel:title=' || title || e'|borderStyle=solid|borderColor=#ccc|titleBGColor=#23b7c9|bgColor=#d7f0f3} \n'
           || '{color:red}' || rate || e'{color} \nh3. ' || heading || e'\n'
           || array_to_string([x || e'\n' FOR x IN lines], '') || '{panel}' AS wiki,
       rate || ' <br><h2>' || heading || '</h2>' || array_to_string([x || '<br>' FOR x IN lines], '')
           || '<br><strong>Issue hash: </strong>' || issue_hash AS html
FROM texts JOIN issue_candidates USING (build_id)
WHERE kind = 'thresholds'
