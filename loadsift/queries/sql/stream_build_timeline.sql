-- uses: build_timeline
SELECT * EXCLUDE (pct95), throughput / nullif(active, 0) AS per_user FROM build_timeline
