-- uses: read_jtl_files
SELECT build_id, lg_id,
       count(*) FILTER (kind = 'sample') AS samples, count(*) FILTER (kind = 'header') AS headers,
       count(*) FILTER (kind = 'child') AS children, count(*) FILTER (kind = 'unparsed') AS unparsed,
       count(*) FILTER (line = '') AS blank, count(*) FILTER (passed) AS ok,
       trunc((max(time_ms) FILTER (kind = 'sample')
              - first(time_ms - response_time ORDER BY time_ms, line_no) FILTER (kind = 'sample')) / 1000)::BIGINT
           AS duration,
       sign(duration) * ((200 * ok + abs(duration)) // nullif(2 * abs(duration), 0)) / 100 AS throughput,
       (20000 * (samples - ok) + samples) // nullif(2 * samples, 0) / 100 AS error_rate
FROM jtl_lines
LEFT JOIN (SELECT * EXCLUDE (ok), ok AND kind = 'sample' AS passed FROM read_jtl_files) USING (build_id, lg_id, line_no)
GROUP BY 1, 2
