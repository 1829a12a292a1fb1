"""Check tracker issues for recurrence in the runs that started after they were filed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsift.functions.sql import exprs
from loadsift.operators.history import number_runs
from loadsift.operators.ranking import number_rows, with_group_aggregates
from loadsift.reports.trackers import PROJECT_ISSUE_KEYS, extract_issue_hashes
from loadsift.schemas import TEST_KEYS
from loadsift.scratch import materialize


def review_issues(issues: DataFrame, findings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each issue's `state`, with counts of the runs it occurs in and of the test's clean runs before and since.

    A closed issue is 'returned' if a clean run preceded its recurrence, and 'unfixed' otherwise. Any other issue is
    'quiet' if a clean run followed its last occurrence, and 'active' otherwise. Issues with no occurrence are 'unseen'.
    """
    numbered_runs = with_group_aggregates(
        number_runs(runs, TEST_KEYS), TEST_KEYS, "count(*) AS test_runs"
    ).selectExpr(
        "build_id",
        "struct(start_time, report_id, build_id, simulation, run_no, test_runs - run_no AS later) AS run",
    )
    occurrences = (
        findings.select(*PROJECT_ISSUE_KEYS, "build_id")
        .distinct()
        .join(numbered_runs, "build_id")
    )
    occurrence_stats = materialize(
        issues.selectExpr(
            "issue_no",
            "project_id",
            "created_at",
            f"explode({extract_issue_hashes()}) AS issue_hash",
        )
        .join(occurrences, PROJECT_ISSUE_KEYS)
        .filter("run.start_time >= created_at")
        .groupBy("issue_no", "project_id", "created_at")
        .agg(
            *exprs(
                "count(DISTINCT build_id) AS runs_seen",
                "min(run) AS first",
                "max(run) AS last",
            )
        )
    )
    matched_issues = occurrence_stats.selectExpr(
        "issue_no", "project_id", "first.simulation", "created_at"
    )
    review_stats = occurrence_stats.join(
        _count_prior_runs(matched_issues, runs), "issue_no"
    ).selectExpr(
        "issue_no",
        "runs_seen",
        "first.build_id AS first_build_id",
        "last.build_id AS last_build_id",
        "first.run_no - 1 - runs_before AS clean_before",
        "last.later AS clean_since",
    )
    return issues.join(review_stats, "issue_no", "left").selectExpr(
        "issue_no",
        """CASE WHEN runs_seen IS NULL THEN 'unseen'
                WHEN status = 'Closed' THEN IF(clean_before > 0, 'returned', 'unfixed')
                ELSE IF(clean_since > 0, 'quiet', 'active') END AS state""",
        "coalesce(runs_seen, 0) AS runs_seen",
        *review_stats.columns[2:],
    )


def _count_prior_runs(issues: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the test's runs that started before each issue: its rank among issues and runs minus its issue rank."""
    ranked_issues = number_rows(
        issues, TEST_KEYS, ["created_at", "issue_no"], "issue_place"
    )
    run_starts = runs.selectExpr(*TEST_KEYS, "start_time AS created_at", "build_id")
    events = ranked_issues.unionByName(run_starts, allowMissingColumns=True)
    # Issues have a null build_id, so they sort before runs with the same timestamp.
    ranked_events = number_rows(
        events, TEST_KEYS, ["created_at", "build_id", "issue_no"], "place"
    )
    return ranked_events.filter("issue_no IS NOT NULL").selectExpr(
        "issue_no", "place - issue_place AS runs_before"
    )
