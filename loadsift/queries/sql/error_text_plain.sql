-- uses: error_findings
SELECT build_id, error_key, concat(
    heading, e'.\n',
    'Request name: ' || nullif(request_name, '') || e'\n',
    'HTTP Method: ' || nullif(method, '') || e'\n',
    'Request URL: ' || nullif(url, '') || e'\n',
    'Request params: ', replace(params_text, ' ', e'\n'), e'\n',
    'Request headers: ' || replace(replace(nullif(headers, ''), ': ', ':'), ' ', e'\n') || e'\n\n',
    e'----\nError description\n',
    'Error count: ' || nullif(error_count, 0) || e';\n',
    'Response code: ' || nullif(response_code, '') || e';\n',
    'Error message: ', messages_text, e'\n----\nResponse body ', bodies_text
) AS description
FROM error_findings
