SELECT build_id, error_key, record_id,
       coalesce(request_name, '') AS request_name, coalesce(method, '') AS method,
       coalesce(response_code, '') AS response_code, coalesce(url, '') AS url, coalesce(headers, '') AS headers,
       error_count::BIGINT AS error_count,
       [coalesce(params, '')] AS params, [coalesce(body, '')] AS bodies, [coalesce(message, '')] AS messages
FROM error_records JOIN test_runs USING (project_id, simulation)
WHERE ts BETWEEN start_time AND coalesce(end_time, ts)
QUALIFY row_number() OVER (PARTITION BY build_id, error_key ORDER BY ts DESC, record_id DESC) = 1
