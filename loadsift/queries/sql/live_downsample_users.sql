SELECT build_id, lg_id, width_s, to_timestamp((floor(epoch(ts) / width_s) + 1) * width_s) AS bucket_end,
       'users' || suffix AS measurement, simulation, env, test_type, max(active) AS active
FROM (
    SELECT *, unnest([1, 5, 30, 60, 300, 600]) AS width_s,
           unnest(['_1s', '_5s', '_30s', '_1m', '_5m', '_10m']) AS suffix
    FROM user_samples WHERE active IS NOT NULL
)
LEFT JOIN test_runs USING (build_id)
GROUP BY ALL
