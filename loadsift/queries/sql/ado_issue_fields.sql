-- uses: file_ado_issues, error_text_html, degradation_issue_text, threshold_issue_text
WITH descriptions AS (
    SELECT build_id, 'error' AS kind, error_key, description FROM error_text_html
    UNION ALL
    SELECT build_id, 'degradation', '', html FROM degradation_issue_text
    UNION ALL
    SELECT build_id, 'thresholds', '', html FROM threshold_issue_text
), offered AS (
    SELECT project_id, issue_hash, tags, list_concat([
        {path: '/fields/System.Title', value: title},
        {path: '/fields/Microsoft.VSTS.Common.Priority', value: '2'},
        {path: '/fields/System.Description', value: description},
        {path: '/fields/System.AssignedTo', value: ado.assignee},
        {path: '/fields/System.AreaPath', value: concat(ado.project, '\' || nullif(ado.team, ''))},
        {path: '/fields/System.IterationPath', value: ado.project},
        {path: '/fields/System.Tags', value: NULL}
    ], ado.custom_fields) AS fields
    FROM file_ado_issues JOIN descriptions USING (build_id, kind, error_key) JOIN project_settings USING (project_id)
), resolved AS (
    SELECT project_id, issue_hash, field.path AS path,
           if(field.path = '/fields/System.Tags',
              concat(regexp_replace(field.value, ';?$', ';'), array_to_string(tags, ';')), field.value) AS value
    FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS place FROM offered)
    QUALIFY place = max(place) OVER (PARTITION BY project_id, issue_hash, field.path)
)
SELECT * FROM resolved WHERE path IS NOT NULL AND value <> ''
