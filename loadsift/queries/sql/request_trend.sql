WITH latest AS (
    SELECT * FROM comparison_history QUALIFY ts = max(ts) OVER (PARTITION BY build_id, request_name, method)
), ordered AS (
    SELECT build_id, request_name, method, project_id, simulation, env, test_type, users,
           (row_number() OVER series)::INT AS seq, pct95, lag(pct95) OVER series AS previous_pct95,
           avg(pct95) OVER (series ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS trailing_mean
    FROM latest
    WHERE NOT contains(build_id, 'audit_' || simulation || '_')
    WINDOW series AS (
        PARTITION BY project_id, simulation, env, test_type, users, request_name, method ORDER BY ts, build_id)
)
SELECT *, 100 * (pct95 - previous_pct95) / nullif(previous_pct95, 0) AS change_pct,
       seq - max(seq) FILTER ((pct95 > previous_pct95) IS NOT TRUE) OVER (
           PARTITION BY project_id, simulation, env, test_type, users, request_name, method ORDER BY seq) AS rises
FROM ordered
