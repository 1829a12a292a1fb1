"""Deduplicate findings against existing tracker issues and build the payloads for new issues.

Each tracker has its own matching rules. The inputs are the findings routed to the tracker and the existing issues
of all trackers. Each new issue gets a `filing_id`, an idempotency key that is stable across reruns.
Deduplication uses hashes and titles, so `texts` only renders the findings that remain.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from loadsift.functions.sql import case_when, exprs, literal, map_lookup
from loadsift.operators.gates import resolve_report_channels
from loadsift.operators.ranking import first_per_group
from loadsift.reports.findings import FINDING_KEYS
from loadsift.scratch import materialize

TextRenderer = Callable[[DataFrame], DataFrame]
"""Takes a DataFrame of finding keys and returns those findings with their rendered text columns."""

PROJECT_ISSUE_KEYS = ["project_id", "issue_hash"]

JIRA_PRIORITY = "Major"
JIRA_ATTACHMENT = "response_body.txt"

ADO_KIND_TAGS = {
    "error": "Error",
    "degradation": "Baseline",
    "thresholds": "Thresholds",
}
ADO_TAGS_PATH = "/fields/System.Tags"
# Standard work item fields, mapped to the SQL expressions that populate them.
ADO_FIELDS = {
    "/fields/System.Title": "title",
    "/fields/Microsoft.VSTS.Common.Priority": "'2'",
    "/fields/System.Description": "html",
    "/fields/System.AssignedTo": "ado.assignee",
    "/fields/System.AreaPath": r"concat_ws('\\', ado.project, nullif(ado.team, ''))",
    "/fields/System.IterationPath": "ado.project",
}

# Constant fields sent to the engagement tracker with every finding.
ENGAGEMENT_CONSTANTS = {
    "severity": "High",
    "issue_type": "Issue",
    "source": "backend_performance",
}

# The lookahead allows overlapping matches, so a hash is found even when adjacent to other hexadecimal text.
_HASH_PATTERN = "(?=([0-9a-f]{64}))"


def extract_issue_hashes() -> str:
    """Return a SQL expression for an issue's distinct candidate finding hashes, using its tracker's matching rules."""
    hash_exprs = {
        "jira": "labels",
        "ado": f"regexp_extract_all(description, {literal(_HASH_PATTERN)})",
        "engagement": "array(source_id)",
    }
    return f"array_distinct({case_when('tracker', hash_exprs)})"


def filter_routed_findings(
    tracker: str, findings: DataFrame, routes: DataFrame
) -> DataFrame:
    """Keep the findings whose kind is routed to `tracker` for their run."""
    is_routed = case_when("kind", {kind: f"send_{kind}" for kind in ADO_KIND_TAGS})
    return (
        findings.join(routes.filter(f"channel = {literal(tracker)}"), "build_id")
        .filter(is_routed)
        .select(findings.columns)
    )


def new_jira_issues(
    findings: DataFrame, existing: DataFrame, settings: DataFrame, texts: TextRenderer
) -> DataFrame:
    """Build new Jira issues. A finding is skipped only if exactly one issue matches on hash label and summary."""
    match_keys = [*PROJECT_ISSUE_KEYS, "title"]
    match_counts = (
        existing.filter("tracker = 'jira'")
        .selectExpr(
            "project_id",
            f"explode({extract_issue_hashes()}) AS issue_hash",
            "summary AS title",
        )
        .groupBy(*match_keys)
        .agg(*exprs("count(*) AS matches"))
    )
    candidates = (
        findings.join(match_counts, match_keys, "left")
        .fillna(0, ["matches"])
        .filter("matches <> 1")
    )
    filing_id_expr = f"IF(matches = 0, {_digest(match_keys)}, {_digest(FINDING_KEYS)})"
    defaults = (
        resolve_report_channels(settings)
        .filter("channel = 'jira'")
        .withColumnRenamed("labels", "project_labels")
    )
    return (
        _deduplicate_findings(candidates, filing_id_expr, texts, "matches")
        .join(defaults, "project_id")
        .join(settings.select("project_id", "jira"), "project_id")
        .selectExpr(
            *FINDING_KEYS,
            *match_keys,
            "matches",
            f"'{JIRA_PRIORITY}' AS priority",
            "issue_type",
            "assignee",
            "concat(array(issue_hash, env, test_type), project_labels) AS labels",
            "filing_id",
            f"""struct(
                    struct(
                        struct(jira.project AS key) AS project,
                        title AS summary,
                        wiki AS description,
                        struct(issue_type AS name) AS issuetype,
                        struct(assignee AS name) AS assignee,
                        struct(priority AS name) AS priority,
                        labels AS labels
                    ) AS fields,
                    people AS watchers,
                    transform(
                        array_compact(array(attachment)),
                        content -> struct('{JIRA_ATTACHMENT}' AS filename, content AS content)
                    ) AS attachments
                ) AS payload""",
        )
    )


def new_ado_issues(
    findings: DataFrame, existing: DataFrame, settings: DataFrame, texts: TextRenderer
) -> DataFrame:
    """Build new Azure DevOps work items, skipping findings whose hash appears in any description in their project.

    Candidate hashes are extracted from the descriptions first, which turns the substring search into an equi-join.
    """
    work_items = existing.filter("tracker = 'ado'")
    existing_hashes = work_items.selectExpr(
        "project_id", f"explode({extract_issue_hashes()}) AS issue_hash"
    )
    tags = f"array('Performance', {map_lookup('kind', ADO_KIND_TAGS)}, env, test_type, results_db) AS tags"
    new_items = _deduplicate_findings(
        findings.join(existing_hashes.distinct(), PROJECT_ISSUE_KEYS, "left_anti"),
        _digest(PROJECT_ISSUE_KEYS),
        texts,
    )
    patch_op = "struct('add' AS op, field.path AS path, CAST(NULL AS STRING) AS `from`, field.value AS value)"
    return _with_ado_fields(
        new_items.selectExpr(
            *PROJECT_ISSUE_KEYS,
            *FINDING_KEYS,
            "short_title AS title",
            tags,
            "filing_id",
            "html",
        ),
        settings,
    ).selectExpr(
        *PROJECT_ISSUE_KEYS,
        *FINDING_KEYS,
        "title",
        "tags",
        "filing_id",
        f"transform(fields, field -> {patch_op}) AS payload",
    )


def new_engagement_issues(
    findings: DataFrame, existing: DataFrame, settings: DataFrame, texts: TextRenderer
) -> DataFrame:
    """Build new engagement issues, skipping hashes with an open issue. Refiling after closure gets a new filing ID."""
    prior_issues = (
        existing.filter("tracker = 'engagement'")
        .groupBy(*exprs("project_id", "source_id AS issue_hash"))
        .agg(
            *exprs(
                "bool_or(status = 'Open') AS is_open", "max(issue_no) AS last_issue_no"
            )
        )
    )
    candidates = findings.join(prior_issues, PROJECT_ISSUE_KEYS, "left").filter(
        "is_open IS NOT TRUE"
    )
    return (
        _deduplicate_findings(
            candidates, _digest([*PROJECT_ISSUE_KEYS, "last_issue_no"]), texts
        )
        .join(
            settings.selectExpr("project_id", "engagement.id AS engagement"),
            "project_id",
        )
        .selectExpr(
            *PROJECT_ISSUE_KEYS,
            "build_id",
            "report_id",
            "kind",
            "error_key",
            "title",
            *(
                f"{literal(value)} AS {name}"
                for name, value in ENGAGEMENT_CONSTANTS.items()
            ),
            "engagement",
            "filing_id",
            """struct(
                   issue_hash AS issue_id,
                   title,
                   IF(kind = 'error', plain, html) AS description,
                   severity AS severity,
                   CAST(NULL AS STRING) AS project,
                   CAST(NULL AS STRING) AS asset,
                   issue_type AS type,
                   source AS source,
                   engagement,
                   report_id
               ) AS payload""",
        )
    )


NEW_ISSUE_BUILDERS = {
    "jira": new_jira_issues,
    "ado": new_ado_issues,
    "engagement": new_engagement_issues,
}


def _deduplicate_findings(
    findings: DataFrame, filing_id_expr: str, texts: TextRenderer, *extra_cols: str
) -> DataFrame:
    """Keep the finding from the earliest report for each `filing_id` and render its text columns."""
    keyed_findings = findings.selectExpr(
        *FINDING_KEYS, "report_id", *extra_cols, f"{filing_id_expr} AS filing_id"
    )
    deduplicated = materialize(
        first_per_group(
            keyed_findings, ["filing_id"], "report_id, error_key, build_id"
        ).drop("report_id")
    )
    return texts(deduplicated).join(deduplicated, FINDING_KEYS)


def _digest(columns: Sequence[str]) -> str:
    return f"sha2(to_json(struct({', '.join(columns)})), 256)"


def _with_ado_fields(work_items: DataFrame, settings: DataFrame) -> DataFrame:
    """Add `fields`: standard fields overridden by the project's custom fields, then tags. Empty values are dropped."""
    standard_fields = ", ".join(
        f"struct('{path}' AS path, {value} AS value)"
        for path, value in ADO_FIELDS.items()
    )
    custom_fields = (
        "filter(coalesce(ado.custom_fields, array()), field -> field.path IS NOT NULL)"
    )
    tags = "concat_ws('', IF(endswith(custom_tags, ';'), custom_tags, custom_tags || ';'), array_join(tags, ';'))"
    return work_items.join(
        settings.select("project_id", "ado"), "project_id"
    ).selectExpr(
        "*",
        f"concat(array({standard_fields}), {custom_fields}) AS offered",
        """filter(offered, (field, place) ->
               NOT array_contains(slice(offered.path, place + 2, size(offered)), field.path)) AS last_offered""",
        f"get(filter(last_offered, field -> field.path = '{ADO_TAGS_PATH}'), 0).value AS custom_tags",
        f"""array_append(
                filter(last_offered, field -> field.path <> '{ADO_TAGS_PATH}' AND field.value <> ''),
                struct('{ADO_TAGS_PATH}' AS path, {tags} AS value)
            ) AS fields""",
    )
