-- uses: error_findings, degradation_tally, sla_tally
SELECT build_id, 'error' AS kind, error_key, issue_hash,
       heading || ' failed with error message: ' || left(messages_text, 100) AS title, heading || '.' AS short_title
FROM error_findings
UNION ALL
SELECT build_id, kind, '',
       sha256(regexp_replace(simulation || ' ' || lower(finding), '^[\s\pZ\x0B\x1C-\x1F\x{85}]+', '')),
       finding || ' in test: ' || simulation, finding || ' in test: ' || simulation
FROM (
    SELECT build_id, 'degradation' AS kind, 'Performance degradation' AS finding
    FROM degradation_tally WHERE degradation_rate > 0
    UNION ALL
    SELECT build_id, 'thresholds', 'Missed thresholds' FROM sla_tally WHERE missed_rate > 0
)
JOIN test_runs USING (build_id)
