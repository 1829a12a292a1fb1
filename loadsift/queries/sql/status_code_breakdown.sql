SELECT *, samples / sum(samples) OVER (PARTITION BY build_id) AS share,
       CASE WHEN regexp_matches(code, '^[1-5]') THEN code[1] || 'xx' ELSE 'NaN' END AS dashboard_class,
       CASE WHEN regexp_matches(code, '^[1-5]') THEN code[1] || 'xx'
            WHEN NOT regexp_matches(code, '[1-5]') THEN 'NaN' END AS summary_class
FROM (
    SELECT build_id, coalesce(status_code, '') AS code, count(*) AS samples, count(response_time) AS timed,
           count(*) FILTER (status IS DISTINCT FROM 'OK') AS failed
    FROM request_samples GROUP BY ALL
)
