-- uses: read_error_uploads
SELECT build_id, error_key, count(*) OVER error AS uploads, request_name, method, response_code, url, headers,
       coalesce(sum(error_count) OVER error, 0)::BIGINT AS error_count, params, bodies, messages
FROM read_error_uploads
WINDOW error AS (PARTITION BY build_id, error_key)
QUALIFY upload_id = min(upload_id) OVER error
