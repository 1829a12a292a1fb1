SELECT record_id, replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
           COLUMNS(['message', 'params', 'body']),
           '&#39;', ''''), '&#47;', '/'), '&quot;', '"'), '%3A', ':'), '%2F', '/'), '%2E', '.'),
           '&amp;', '&'), '&gt;', '>'), '%7C', '|'), '&lt;', '<'), '"', '\"')
FROM error_records
