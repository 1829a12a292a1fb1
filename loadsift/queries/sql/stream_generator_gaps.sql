SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000 AS gap_ms
FROM (
    SELECT build_id, lg_id, lag(ts) OVER (PARTITION BY build_id, lg_id ORDER BY ts) AS silent_from, ts AS silent_until
    FROM user_samples
)
WHERE epoch_us(silent_until) - epoch_us(silent_from) > 30000000
