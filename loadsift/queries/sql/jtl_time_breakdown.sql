-- uses: read_jtl_files
SELECT build_id, request_name, count(*) AS samples, count(*) FILTER (in_order) AS usable,
       avg(connect_time) FILTER (in_order) AS connect_ms,
       avg(latency - connect_time) FILTER (in_order) AS wait_ms,
       avg(response_time - latency) FILTER (in_order) AS download_ms,
       coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM (
    SELECT *, connect_time BETWEEN 0 AND latency AND latency <= response_time AS in_order
    FROM read_jtl_files WHERE kind = 'sample'
)
GROUP BY 1, 2
