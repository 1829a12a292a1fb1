-- uses: printed_errors
SELECT *, printed[1][3:-3] AS params_text, printed[2] AS bodies_text, printed[3] AS messages_text,
       'Functional error in test: ' || simulation || '. Request "' || request_name || '"' AS heading,
       sha256(regexp_replace(concat_ws('_', simulation, url, printed[3], request_name),
                             '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g')) AS issue_hash
FROM printed_errors JOIN test_runs USING (build_id)
WHERE NOT merged
