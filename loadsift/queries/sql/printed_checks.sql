-- uses: sla_checks
SELECT *, if(target = 'response_time' AND metric = trunc(metric), metric::BIGINT::VARCHAR, metric::VARCHAR) AS shown
FROM sla_checks
WHERE color <> 'unknown'
