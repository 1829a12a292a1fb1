-- uses: issue_candidates
WITH later AS (
    SELECT issue_no, r.build_id, r.simulation,
           row_number() OVER (PARTITION BY issue_no ORDER BY start_time, report_id, r.build_id) AS place,
           bool_or(CASE tracker WHEN 'jira' THEN list_contains(labels, issue_hash)
                                WHEN 'ado' THEN contains(description, issue_hash)
                                WHEN 'engagement' THEN source_id = issue_hash END) AS shows
    FROM tracker_issues i JOIN test_runs r ON r.project_id = i.project_id AND start_time >= created_at
    LEFT JOIN issue_candidates c ON c.build_id = r.build_id
    GROUP BY issue_no, r.build_id, r.simulation, start_time, report_id
), seen AS (
    SELECT issue_no, count(*) AS runs_seen, min(place) AS first_place, max(place) AS last_place,
           arg_min(build_id, place) AS first_build_id, arg_max(build_id, place) AS last_build_id,
           arg_min(simulation, place) AS first_test, arg_max(simulation, place) AS last_test
    FROM later WHERE shows GROUP BY issue_no
), clean AS (
    SELECT issue_no, count(*) FILTER (place < first_place AND simulation = first_test) AS clean_before,
           count(*) FILTER (place > last_place AND simulation = last_test) AS clean_since
    FROM seen JOIN later USING (issue_no) GROUP BY issue_no
)
SELECT issue_no,
       CASE WHEN seen.runs_seen IS NULL THEN 'unseen'
            WHEN status = 'Closed' THEN if(clean_before > 0, 'returned', 'unfixed')
            ELSE if(clean_since > 0, 'quiet', 'active') END AS state,
       coalesce(seen.runs_seen, 0) AS runs_seen, first_build_id, last_build_id, clean_before, clean_since
FROM tracker_issues LEFT JOIN seen USING (issue_no) LEFT JOIN clean USING (issue_no)
