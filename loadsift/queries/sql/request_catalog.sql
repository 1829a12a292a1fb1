SELECT build_id, request_name, list(DISTINCT method ORDER BY method) AS methods,
       bool_or(method = 'TRANSACTION') AS "transaction", count(DISTINCT lg_id) AS generators
FROM request_samples
GROUP BY build_id, request_name
