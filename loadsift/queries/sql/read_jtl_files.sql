WITH split AS (
    SELECT *, [
        CASE WHEN x LIKE '"%'
             THEN replace(regexp_extract(x, '(?s)^"((?:[^"]|"")*)"?(.*)', 1), '""', '"')
                  || regexp_extract(x, '(?s)^"((?:[^"]|"")*)"?(.*)', 2)
             ELSE x END
        FOR x IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)', 1)
    ] || repeat(['not_found'], 17) AS cell
    FROM jtl_lines WHERE line <> ''
), typed AS (
    SELECT *, [CASE WHEN regexp_full_match(x, ' *[+-]?[0-9]+ *') THEN try_cast(x AS BIGINT) END FOR x IN cell] AS number
    FROM split
)
SELECT build_id, lg_id, line_no,
       CASE WHEN cell[3] = 'label' THEN 'header' WHEN regexp_matches(cell[3], '-[0-9]+$') THEN 'child'
            WHEN number[1] IS NULL OR number[2] IS NULL THEN 'unparsed' ELSE 'sample' END AS kind,
       number[1] AS time_ms, number[2] AS response_time, cell[3] AS request_name, cell[4] AS status_code,
       cell[8] = 'true' AS ok, cell[9] AS failure_message, number[10] AS bytes, number[13] AS all_threads,
       cell[14] AS url, number[15] AS latency, number[17] AS connect_time
FROM typed
