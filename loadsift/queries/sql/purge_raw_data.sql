SELECT source, build_id,
       CASE WHEN lower(remove_raw_data) IN ('yes', 'true', 't', 'y', '1') THEN 'remove'
            WHEN lower(coalesce(remove_raw_data, 'no')) IN ('no', 'false', 'f', 'n', '0') THEN 'keep'
            ELSE 'invalid' END AS action,
       n AS rows_before, if(action = 'remove', 0, n) AS rows_after
FROM (
    SELECT 'requests' AS source, build_id, count(*) AS n FROM request_samples GROUP BY build_id
    UNION ALL
    SELECT 'users', build_id, count(*) FROM user_samples GROUP BY build_id
)
LEFT JOIN test_runs USING (build_id)
