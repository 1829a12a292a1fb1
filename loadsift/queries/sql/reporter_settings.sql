WITH channels AS (
    SELECT *, unnest(['jira', 'ado', 'engagement', 'email']) AS channel,
           unnest([
               (jira.url <> '' AND jira.login <> '' AND jira.project <> '') IS TRUE,
               (ado.org <> '' AND ado.project <> '') IS TRUE,
               (engagement.id <> '' AND engagement.report_url <> '' AND engagement.query_url <> '') IS TRUE,
               (email.task_id <> '' AND len(email.recipients) > 0) IS TRUE
           ]) AS enabled,
           '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$' AS padding
    FROM project_settings
)
SELECT project_id, channel, enabled,
       CASE WHEN enabled AND channel = 'jira' THEN coalesce(jira.assignee, jira.login)
            WHEN enabled AND channel = 'ado' THEN ado.assignee END AS assignee,
       CASE WHEN enabled AND channel = 'jira' THEN coalesce(jira.issue_type, 'Bug') END AS issue_type,
       CASE WHEN enabled AND channel = 'jira' AND jira.labels <> ''
            THEN [regexp_replace(x, padding, '', 'g') FOR x IN string_split(jira.labels, ',')] ELSE [] END AS labels,
       CASE WHEN enabled AND channel = 'jira' AND jira.watchers <> ''
            THEN [regexp_replace(x, padding, '', 'g') FOR x IN string_split(jira.watchers, ',')]
            WHEN enabled AND channel = 'email' THEN email.recipients ELSE [] END AS people
FROM channels
