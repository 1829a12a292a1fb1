-- uses: request_trend
WITH keyed AS (
    SELECT *, (project_id, simulation, env, test_type, users, request_name, method) AS series FROM request_trend
), centred AS (
    SELECT *, median(pct95) OVER (PARTITION BY series) AS usual FROM keyed
    QUALIFY count(*) OVER (PARTITION BY series) >= 8
)
SELECT build_id, request_name, method, pct95, usual, spread, (pct95 - usual) / spread AS score,
       if(score > 0, 'slower', 'faster') AS direction
FROM (SELECT *, median(abs(pct95 - usual)) OVER (PARTITION BY series) AS spread FROM centred)
WHERE spread > 0 AND abs(score) > 5
