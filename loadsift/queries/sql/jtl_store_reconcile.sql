-- uses: read_jtl_files
WITH filed AS (
    SELECT build_id, lg_id, request_name, time_ms, true AS filed,
           row_number() OVER (PARTITION BY build_id, lg_id, request_name, time_ms) AS copy
    FROM read_jtl_files WHERE kind = 'sample'
), kept AS (
    SELECT build_id, lg_id, request_name, epoch_us(ts) // 1000 AS time_ms, true AS kept,
           row_number() OVER (PARTITION BY build_id, lg_id, request_name, time_ms) AS copy
    FROM request_samples SEMI JOIN jtl_lines USING (build_id, lg_id)
)
SELECT build_id, lg_id, request_name, count(f.filed) AS in_file, count(k.kept) AS in_store,
       count(*) FILTER (f.filed AND k.kept) AS matched,
       count(*) FILTER (k.kept IS NULL) AS only_file, count(*) FILTER (f.filed IS NULL) AS only_store
FROM filed f FULL JOIN kept k USING (build_id, lg_id, request_name, time_ms, copy)
GROUP BY 1, 2, 3
