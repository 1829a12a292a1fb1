-- uses: read_error_logs, read_error_uploads
SELECT project_id, simulation,
       (row_number() OVER (PARTITION BY project_id, simulation ORDER BY sum(n) DESC, error_key))::INT AS place,
       error_key, sum(n)::BIGINT AS occurrences, count(DISTINCT build_id) AS builds, max(start_time) AS last_seen
FROM (
    SELECT build_id, error_key, 1 AS n FROM read_error_logs
    UNION ALL
    SELECT build_id, error_key, coalesce(error_count, 0) FROM read_error_uploads
)
JOIN test_runs USING (build_id)
GROUP BY project_id, simulation, error_key
QUALIFY place <= 10
