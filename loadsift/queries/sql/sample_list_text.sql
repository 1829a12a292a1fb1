-- uses: printed_errors
SELECT build_id, error_key, printed[1] AS params_text, printed[2] AS bodies_text, printed[3] AS messages_text
FROM printed_errors
WHERE merged
