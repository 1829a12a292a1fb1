-- uses: read_error_logs
SELECT build_id, error_key, count(*) OVER error AS error_count, count(DISTINCT lg_id) OVER error AS generators,
       request_name, response_code, url, message
FROM read_error_logs
WINDOW error AS (PARTITION BY build_id, error_key)
QUALIFY row_number() OVER (error ORDER BY line_no, lg_id) = 1
