WITH sequence AS (
    SELECT build_id,
           lag(build_id) OVER (PARTITION BY project_id, simulation, env, test_type
                               ORDER BY start_time, report_id, build_id) AS previous_build_id
    FROM test_runs
), pooled AS (
    SELECT sequence.*, request_name, method, response_time, s.build_id = sequence.build_id AS is_new
    FROM sequence, unnest([build_id, previous_build_id]) AS members(member)
    JOIN request_samples s ON s.build_id = member
    WHERE previous_build_id IS NOT NULL AND response_time IS NOT NULL
), ranked AS (
    SELECT *, (rank() OVER by_time + count(*) OVER by_time) / 2 AS mid_rank,
           count(*) FILTER (is_new) OVER by_time / count(*) FILTER (is_new) OVER whole
               - count(*) FILTER (NOT is_new) OVER by_time / count(*) FILTER (NOT is_new) OVER whole AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY build_id, request_name, method), by_time AS (whole ORDER BY response_time)
)
SELECT build_id, request_name, method, previous_build_id,
       count(*) FILTER (is_new) AS samples, count(*) FILTER (NOT is_new) AS previous_samples,
       max(abs(gap)) AS distance,
       (sum(mid_rank) FILTER (is_new) - samples * (samples + 1) / 2) / samples / previous_samples AS slower_chance,
       CASE WHEN distance <= sqrt(-ln(0.01 / 2) / 2 * (1 / samples + 1 / previous_samples)) THEN 'same'
            WHEN slower_chance >= 0.5 THEN 'slower' ELSE 'faster' END AS verdict
FROM ranked
GROUP BY 1, 2, 3, 4
HAVING samples > 0 AND previous_samples > 0
