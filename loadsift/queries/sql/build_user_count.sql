SELECT build_id, count(peak) AS generators, coalesce(sum(peak), 0)::BIGINT AS users
FROM test_runs
LEFT JOIN (SELECT build_id, lg_id, max(user_count) AS peak FROM user_samples GROUP BY ALL) USING (build_id)
GROUP BY build_id
