-- uses: error_findings
SELECT build_id, error_key, concat(
    '{panel:title=', heading, '.Enviroment: ', env, ', type: ', test_type,
    e'.|borderStyle=solid|borderColor=#ccc|titleBGColor=#23b7c9|bgColor=#d7f0f3} \nh3. Request description\n',
    '*Request name*: ' || nullif(request_name, '') || e'\n',
    '*HTTP Method*: ' || nullif(method, '') || e'\n',
    '*Request URL*: ' || nullif(url, '') || e'\n',
    '*Request params*: ', replace(params_text, ' ', e'\n'), e'\n',
    '*Request headers*: {code}' || replace(replace(nullif(headers, ''), ': ', ':'), ' ', e'\n') || e'\n{code}\n',
    e'---- \n h3. Error description\n',
    '*Error count*: ' || nullif(error_count, 0) || e';\n',
    '*Response code*: ' || nullif(response_code, '') || e';\n',
    '*Error message*: {color:red}', messages_text, e'{color}\n',
    if(length(bodies_text) >= 55000, e'---- \n See response body attached.\n',
       e'---- \n h3. Response body {code:html}' || bodies_text || '{code}'),
    '{panel}'
) AS description, length(bodies_text) >= 55000 AS attached
FROM error_findings
