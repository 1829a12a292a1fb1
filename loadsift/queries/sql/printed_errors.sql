-- uses: error_table_latest, merge_generator_errors
-- The errors of the runs (merged = false) and of the uploads (merged = true), with their three lists printed.
SELECT *, [
    '[' || array_to_string([
        coalesce(quoted.mark || array_to_string([
            CASE WHEN c IN ('\', quoted.mark) THEN '\' || c
                 WHEN c = chr(9) THEN '\t' WHEN c = chr(10) THEN '\n' WHEN c = chr(13) THEN '\r'
                 WHEN regexp_matches(c, '[ \pL\pM\pN\pP\pS]') THEN c
                 WHEN unicode(c) < 256 THEN printf('\x%02x', unicode(c))
                 WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
                 ELSE printf('\U%08x', unicode(c)) END
            FOR c IN regexp_extract_all(quoted.text, '(?s)[ \w]+|.')
        ], '') || quoted.mark, 'None')
        FOR quoted IN [{text: t, mark: if(contains(t, '''') AND NOT contains(t, '"'), '"', '''')} FOR t IN texts]
    ], ', ') || ']'
    FOR texts IN [params, bodies, messages]
] AS printed
FROM (
    SELECT *, false AS merged FROM error_table_latest
    UNION ALL BY NAME
    SELECT *, true AS merged FROM merge_generator_errors
)
