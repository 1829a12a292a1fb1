SELECT project_id, simulation, test_type, users,
       (row_number() OVER (PARTITION BY project_id, simulation, test_type, users ORDER BY max(ts) DESC, build_id))::INT
           AS build_rank,
       build_id, max(ts) AS stored_at
FROM comparison_history
WHERE NOT contains(build_id, 'audit_' || simulation || '_')
GROUP BY project_id, simulation, test_type, users, build_id
QUALIFY build_rank <= 5
