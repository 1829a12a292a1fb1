-- uses: live_downsample_users
SELECT build_id, width_s, bucket_end, count(*) AS generators, sum(active)::BIGINT AS active, max(active) AS busiest
FROM live_downsample_users
GROUP BY ALL
