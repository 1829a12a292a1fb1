-- uses: baseline_degradations, degradation_tally, issue_candidates
WITH texts AS (
    SELECT build_id, 'The following requests are slower than baseline:' AS heading,
           'Test performance degradation is ' || degradation_rate || '% compared to the baseline.' AS rate,
           list(format('"{}" reached {} ms by pct95. Baseline {} ms.', request_name, metric, baseline)
                ORDER BY request_name, metric, baseline) AS lines
    FROM baseline_degradations JOIN degradation_tally USING (build_id) GROUP BY 1, 2, 3
)
SELECT build_id,
       '{panel:title=' || title || e'|borderStyle=solid|borderColor=#ccc|titleBGColor=#23b7c9|bgColor=#d7f0f3} \n'
           || '{color:red}' || rate || e'{color} \nh3. ' || heading || e'\n'
           || array_to_string([x || e'\n' FOR x IN lines], '') || '{panel}' AS wiki,
       rate || '<br><h3>' || heading || '</h3>' || array_to_string([x || '<br>' FOR x IN lines], '')
           || '<br><strong>Issue hash: </strong>' || issue_hash AS html
FROM texts JOIN issue_candidates USING (build_id)
WHERE kind = 'degradation'
