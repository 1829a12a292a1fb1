WITH minutes AS (
    SELECT build_id, request_name, method, to_timestamp((floor(epoch(ts) / 60) + 1) * 60) AS bucket_end,
           count(*) AS total, count(*) FILTER (status = 'KO') AS ko,
           min(response_time) AS min, max(response_time) AS max,
           sign(sum(response_time)) * ((200 * abs(sum(response_time)) + count(*)) // (2 * count(*))) / 100 AS mean,
           quantile_cont(response_time, [0.5, 0.75, 0.9, 0.95, 0.99]) AS percentiles
    FROM request_samples WHERE response_time IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT build_id, request_name, method, bucket_end, rule_id, target, total,
       CASE WHEN target <> 'response_time' THEN (20000 * ko + total) // (2 * total) / 100
            WHEN aggregation = 'min' THEN min
            WHEN aggregation = 'max' THEN max
            WHEN aggregation IN ('avg', 'mean') THEN mean
            ELSE trunc(round(percentiles[list_position(['pct50', 'pct75', 'pct90', 'pct95', 'pct99'], aggregation)], 3))
       END::DOUBLE AS metric,
       value
FROM minutes
JOIN test_runs USING (build_id)
JOIN sla_rules r USING (project_id, simulation, env)
WHERE target <> 'throughput'
  AND CASE scope WHEN 'all' THEN false
                 WHEN 'every' THEN NOT EXISTS (
                     FROM sla_rules o
                     WHERE (o.project_id, o.simulation, o.env, o.target) = (r.project_id, r.simulation, r.env, r.target)
                       AND o.scope = request_name AND o.scope NOT IN ('all', 'every'))
                 ELSE scope = request_name END
  AND CASE comparison WHEN 'gte' THEN metric >= value WHEN 'lte' THEN metric <= value WHEN 'gt' THEN metric > value
                      WHEN 'lt' THEN metric < value WHEN 'eq' THEN metric = value END
