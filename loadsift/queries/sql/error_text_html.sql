-- uses: error_findings
SELECT build_id, error_key, issue_hash, concat(
    '<h3>Request description</h3>',
    '<strong>Request name</strong>: ' || nullif(request_name, '') || '<br>',
    '<strong>HTTP Method</strong>: ' || nullif(method, '') || '<br>',
    '<strong>Request URL</strong>: ' || nullif(url, '') || '<br>',
    '<strong>Request params</strong>: ', replace(params_text, ' ', '<br>'), '<br>',
    '<strong>Request headers</strong>: <br>'
        || replace(replace(replace(nullif(headers, ''), ', ', ','), ': ', ':'), ' ', '<br>') || '<br>',
    '<h3>Error description</h3>',
    '<strong>Error count</strong>: ' || nullif(error_count, 0) || ';<br>',
    '<strong>Response code</strong>: ' || nullif(response_code, '') || ';<br>',
    '<strong>Error message</strong>: ', messages_text, '<br>',
    '<h3>Response body</h3><code>', replace(replace(bodies_text, '<', '&lt;'), '>', '&gt;'), '</code>',
    '<br><strong>Issue hash: </strong>', issue_hash
) AS description
FROM error_findings
