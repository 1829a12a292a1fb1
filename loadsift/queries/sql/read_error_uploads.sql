WITH entries AS (
    SELECT upload_id, member.key AS error_key, build_id, lg_id, member.value AS e, member.type AS entry_type
    FROM (SELECT *, if(json_valid(content), content, '[]')::JSON AS parsed FROM error_uploads), json_each(parsed) member
    WHERE json_type(parsed) = 'OBJECT'
    QUALIFY member.id = max(member.id) OVER (PARTITION BY upload_id, member.key)
)
SELECT upload_id, error_key, build_id, lg_id,
       e ->> 'Request name' AS request_name, e ->> 'Method' AS method, e ->> 'Response code' AS response_code,
       e ->> 'Request URL' AS url, e ->> 'Request headers' AS headers,
       CASE WHEN json_type(e -> 'Error count') IN ('BIGINT', 'UBIGINT')
              OR json_type(e -> 'Error count') = 'VARCHAR' AND regexp_full_match(e ->> 'Error count', '[0-9]+')
            THEN try_cast(e ->> 'Error count' AS BIGINT) END AS error_count,
       CASE WHEN json_type(e -> 'Request_params') = 'ARRAY' THEN (e -> 'Request_params')::VARCHAR[] END AS params,
       CASE WHEN json_type(e -> 'Response') = 'ARRAY' THEN (e -> 'Response')::VARCHAR[] END AS bodies,
       CASE WHEN json_type(e -> 'Error_message') = 'ARRAY' THEN (e -> 'Error_message')::VARCHAR[] END AS messages
FROM entries
WHERE entry_type = 'OBJECT'
