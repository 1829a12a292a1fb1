WITH polled AS (
    SELECT source, build_id, lg_id, ts, to_timestamp((floor(epoch(stored_at) / 60) + 1) * 60) AS poll_at
    FROM (
        SELECT 'requests' AS source, build_id, lg_id, ts, stored_at FROM request_samples
        UNION ALL
        SELECT 'users', build_id, lg_id, ts, stored_at FROM user_samples
    )
), marked AS (
    SELECT *, max(ts) OVER (
        PARTITION BY source, build_id, lg_id ORDER BY epoch_us(poll_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS mark
    FROM polled
)
SELECT source, build_id, lg_id, poll_at, count(*) AS arrived,
       count(*) FILTER (mark IS NULL OR ts > mark) AS fresh, count(*) FILTER (ts <= mark) AS late,
       max(mark) AS previous_mark, greatest(max(mark), max(ts)) AS high_water
FROM marked
GROUP BY source, build_id, lg_id, poll_at
