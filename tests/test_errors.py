"""Test the similarity-based operators against brute-force difflib references. All logs and messages are synthetic."""

import json
import random
import re
from collections import defaultdict
from difflib import SequenceMatcher
from functools import reduce
from itertools import accumulate, combinations

import pytest

from loadsift.functions.similarity import SimilarityIndex, BitParallelLcs
from loadsift.functions.text import LOG_DECODING
from loadsift.operators import errors
from loadsift.operators.families import cluster_messages
from loadsift.operators.templates import extract_body_templates, with_templates
from loadsift.queries.errors import launch_error_logs
from loadsift.reports.launch import FIELD_LOG_LEVELS
from loadsift.schemas import ERROR, ERROR_EXAMPLE_COLUMNS
from loadsift.sources.error_logs import parse_error_logs
from loadsift.sources.error_uploads import ENTRY_FIELDS, parse_uploads
from tests.rows import (
    make_error_record,
    create_table_df,
    make_log_line,
    make_line_rows,
    make_upload,
)
from tests.support import collect_dicts


def ratio(candidate: str, reference: str) -> float:
    return SequenceMatcher(None, candidate, reference).ratio()


def generate_similar_texts(seed: int, count: int) -> list[str]:
    """Generate texts by slightly mutating earlier ones, so that similarity is highly non-transitive."""
    rng = random.Random(seed)
    texts = ["", "the upstream pool is drained"]
    while len(texts) < count:
        text = rng.choice(texts[-12:])
        offset = rng.randint(0, len(text))
        texts.append(
            text[:offset]
            + "".join(rng.choices("abcdefghij ü🛒", k=5))
            + text[offset + rng.randint(2, 9) :]
        )
    return texts


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


@pytest.fixture(scope="module")
def logged(spark, tables):
    rng = random.Random(4)
    texts = generate_similar_texts(5, 90)
    hot_key_lines = [
        make_log_line(
            "busy", **dict(zip(("body", "params", "message"), rng.choices(texts, k=3)))
        )
        for _ in range(200)
    ]
    synthetic_df = create_table_df(
        spark,
        "error_log_lines",
        [
            *make_line_rows(hot_key_lines, "hot"),
            *make_line_rows(hot_key_lines[::-3], "hot", "g2"),
        ],
    )
    return parse_error_logs(tables["error_log_lines"].unionByName(synthetic_df))


@pytest.mark.parametrize("batch_size", [9, 500])
def test_log_examples_match_sequential_reference(logged, batch_size):
    expected = {}
    for key, lines in group_rows(
        collect_dicts(logged.orderBy("line_no")), *errors.LOGGED_ERROR_KEYS
    ).items():
        examples_by_field = {"body": [], "params": [], "message": []}
        for line in lines:
            for field, examples in examples_by_field.items():
                if any(ratio(line[field], example) > 0.7 for example in examples):
                    break
                examples.append(line[field])
        expected[key] = [
            len(lines),
            lines[0]["url"],
            lines[0]["headers"],
            *examples_by_field.values(),
        ]
    actual = group_rows(
        collect_dicts(errors.summarize_logs(logged, batch_size=batch_size)),
        *errors.LOGGED_ERROR_KEYS,
    )
    columns = ["error_count", "url", "headers", "bodies", "params", "messages"]
    assert {
        key: [row[column] for column in columns] for key, [row] in actual.items()
    } == expected


@pytest.mark.parametrize("pool_examples", [False, True])
def test_merges_errors_from_all_logs_and_uploads_per_build(
    spark, tables, logged, pool_examples
):
    content = json.dumps(
        {"busy": {"Error count": 7, "Response": generate_similar_texts(13, 20)}}
    )
    synthetic_df = create_table_df(
        spark, "error_uploads", [make_upload(1, content, build_id="hot", lg_id="g0")]
    )
    uploads_df = parse_uploads(tables["error_uploads"].unionByName(synthetic_df))
    summaries = [
        *collect_dicts(errors.summarize_logs(logged).orderBy("lg_id")),
        *collect_dicts(uploads_df.orderBy("upload_id")),
    ]

    def merge_examples(example_lists: list[list[str] | None]) -> list[str] | None:
        deduplicated = []
        for text in (
            text for texts in example_lists for text in texts or [] if text is not None
        ):
            if all(ratio(text, example) <= 0.7 for example in deduplicated):
                deduplicated.append(text)
        return deduplicated if pool_examples else example_lists[0]

    expected = {
        key: [len(rows), sum(row["error_count"] or 0 for row in rows), rows[0]["url"]]
        + [
            merge_examples([row[name] for row in rows])
            for name in ERROR_EXAMPLE_COLUMNS
        ]
        for key, rows in group_rows(summaries, *ERROR).items()
    }
    actual = group_rows(
        collect_dicts(
            errors.merge_generator_error_summaries(logged, uploads_df, pool_examples)
        ),
        *ERROR,
    )
    columns = ["summaries", "error_count", "url", *ERROR_EXAMPLE_COLUMNS]
    assert {
        key: [row[column] for column in columns] for key, [row] in actual.items()
    } == expected


def test_body_similarity_is_relative_to_first_body_per_key(logged):
    expected = set()
    for (build, generator, key), lines in group_rows(
        collect_dicts(logged.orderBy("line_no")), *errors.LOGGED_ERROR_KEYS
    ).items():
        for (body,), occurrences in group_rows(lines, "body").items():
            similarity = ratio(body, lines[0]["body"])
            expected.add(
                (
                    build,
                    generator,
                    occurrences[0]["line_no"],
                    key,
                    len(occurrences),
                    similarity,
                    similarity > 0.7,
                )
            )
    assert sorted(
        map(tuple, errors.compute_body_similarity(logged).collect())
    ) == sorted(expected)


@pytest.mark.parametrize(("limit", "batch_size"), [(20, 500), (12, 7)])
def test_representatives_are_dissimilar_and_cover_all_bodies_when_below_limit(
    logged, limit, batch_size
):
    lines_by_key = group_rows(collect_dicts(logged), "build_id", "error_key")
    actual = collect_dicts(
        errors.select_representative_bodies(logged, limit, batch_size=batch_size)
    )
    assert len(actual) == len(lines_by_key)
    for row in actual:
        bodies, representatives = [
            line["body"] for line in lines_by_key[row["build_id"], row["error_key"]]
        ], row["bodies"]
        assert (row["error_count"], row["distinct_bodies"]) == (
            len(bodies),
            len(set(bodies)),
        )
        assert 1 <= len(representatives) <= limit and set(representatives) <= set(
            bodies
        )
        assert all(
            ratio(later, earlier) <= 0.7
            for earlier, later in combinations(representatives, 2)
        )
        assert len(representatives) == limit or all(
            any(ratio(body, reference) > 0.7 for reference in representatives)
            for body in bodies
        )


@pytest.mark.parametrize("block_size", [6, 512])
def test_clusters_are_connected_components_of_similar_pairs(spark, tables, block_size):
    texts = [*generate_similar_texts(6, 80), "retry 1 of 5", "retry 22 of 500", None]
    synthetic_records = [
        make_error_record(i, simulation="hot", message=text)
        for i, text in enumerate(texts)
    ]
    records_df = tables["error_records"].unionByName(
        create_table_df(spark, "error_records", synthetic_records)
    )
    expected = set()
    for test_key, rows in group_rows(
        collect_dicts(records_df.filter("message IS NOT NULL")),
        "project_id",
        "simulation",
    ).items():
        patterns = [re.sub("[0-9]+", "#", row["message"]) for row in rows]
        clusters = {pattern: {pattern} for pattern in patterns}
        for left, right in combinations(clusters, 2):
            if max(ratio(left, right), ratio(right, left)) > 0.7:
                merged = clusters[left] | clusters[right]
                clusters.update(dict.fromkeys(merged, merged))
        for pattern, cluster in clusters.items():
            sizes = len(cluster), sum(map(patterns.count, cluster))
            expected.add(
                (*test_key, pattern, patterns.count(pattern), min(cluster), *sizes)
            )
    assert sorted(
        map(tuple, cluster_messages(records_df, block_size=block_size).collect())
    ) == sorted(expected)


def test_extracts_original_templates_from_generated_bodies(spark):
    rng = random.Random(7)

    def generate_words() -> str:
        return " ".join(
            "".join(rng.choices("ghijklmnop", k=5)) for _ in range(rng.randint(2, 6))
        )

    renderers = {
        "<h1>Sorry</h1><p>{{p}}</p><i>Ref {{id}}</i>": lambda: (
            f"<h1>Sorry</h1>{''.join(f'<p>{generate_words()}</p>' for _ in range(rng.randint(1, 4)))}"
            f"<i>Ref 7{rng.getrandbits(40):010x}</i>"
        ),
        '{"status": "busy", "detail": "{{detail}}"}': lambda: f'{{"status": "busy", "detail": "{generate_words()}"}}',
        "Crash: {{text}} at {{frame}}": lambda: (
            f"Crash: {generate_words()}{''.join(f' at app.C{rng.random()}(line 5)' for _ in range(rng.randint(1, 900)))}"
        ),
    }
    lines = [
        make_log_line(f"key{i % 10}", body=render())
        for i in range(30)
        for render in renderers.values()
    ]
    actual = collect_dicts(
        extract_body_templates(
            parse_error_logs(
                create_table_df(spark, "error_log_lines", make_line_rows(lines))
            )
        )
    )
    assert {
        row["template"]: (row["lines"], row["error_keys"]) for row in actual
    } == dict.fromkeys(renderers, (30, 10))
    assert sorted(row["fields"] for row in actual) == [
        ["detail"],
        ["p", "id"],
        ["text", "frame"],
    ]


def test_wide_rows_and_long_keys_produce_one_template_each(spark):
    rng = random.Random(8)
    long_key = "a_long_name_" * 9
    values = iter(range(10**5))

    def render_cells(count: int) -> str:
        return "".join(
            f"<c{column}>{next(values)}</c{column}>" for column in range(count)
        )

    def render_table(num_columns: int) -> str:
        return f"<table>{''.join(f'<tr>{render_cells(num_columns)}</tr>' for _ in range(rng.randint(1, 9)))}</table>"

    bodies = [
        body
        for _ in range(20)
        for body in (
            render_table(4),
            render_table(30),
            f'{{"{long_key}": "{next(values)}"}}',
        )
    ]
    lines = make_line_rows(
        [make_log_line(f"key{i}", body=body) for i, body in enumerate(bodies)]
    )
    actual = collect_dicts(
        extract_body_templates(
            parse_error_logs(create_table_df(spark, "error_log_lines", lines))
        )
    )
    assert sorted((len(row["fields"]), row["lines"]) for row in actual) == [
        (1, 20),
        (4, 20),
        (30, 20),
    ]
    assert [long_key] in [row["fields"] for row in actual]


def test_bit_parallel_lcs_matches_dynamic_programming_reference():
    def compute_lcs_length(left: str, right: str) -> int:
        row = [0] * (len(right) + 1)
        for left_char in left:
            diagonal = [
                length + (left_char == right_char)
                for length, right_char in zip(row, right)
            ]
            row = list(accumulate(map(max, row[1:], diagonal), max, initial=0))
        return row[-1]

    texts = generate_similar_texts(9, 40)
    lcs = BitParallelLcs()
    for text in texts:
        lcs.add(text)
    assert all(
        lcs.longest(text).tolist()
        == [compute_lcs_length(text, other) for other in texts]
        for text in texts
    )


def test_similarity_index_prunes_unrelated_messages():
    rng = random.Random(10)
    words = ["".join(rng.choices("etaoinshrdlu", k=5)) for _ in range(300)]
    messages = [" ".join(rng.choices(words, k=12)) for _ in range(300)]
    index = SimilarityIndex(messages[50:])
    assert not any(len(index.candidates(message, 0.7)) for message in messages[:50])


def test_every_body_contains_its_template_literals_in_order(logged):
    rows = collect_dicts(with_templates(logged))
    assert sum(row["lines"] for row in rows) == logged.count()
    for row in rows:
        position = 0
        for literal in re.split(r"\{\{[\w-]+\}\}", row["template"]):
            position = row["body"].index(literal, position) + len(literal)


def test_launch_logs_match_python_reference(spark, tables):
    def format_message(label: str, value: object) -> str | None:
        if not isinstance(value, list):
            return None if value in (None, "undefined") else f"{label}: {value}"
        texts = [text or "" for text in value]
        if len(texts) > 1:
            return "".join(
                f"{label} {number}: {text};;\n" for number, text in enumerate(texts, 1)
            )
        return None if "undefined" in str(texts) else f"{label}: {str(texts)[2:-2]}"

    expected = []
    for row in collect_dicts(
        errors.merge_summaries(parse_uploads(tables["error_uploads"]))
    ):
        for line_no, (column, level) in enumerate(FIELD_LOG_LEVELS.items(), 1):
            if text := format_message(ENTRY_FIELDS[column], row[column]):
                decoded = reduce(
                    lambda acc, pair: acc.replace(*pair), LOG_DECODING, text
                )
                expected.append(
                    (row["build_id"], row["error_key"], line_no, level, decoded)
                )
        method, code = (
            None if row[name] == "undefined" else row[name]
            for name in ("method", "response_code")
        )
        error_id = "_".join(
            part for part in (method, row["request_name"], code) if part is not None
        )
        expected.append((row["build_id"], row["error_key"], 10, "ERROR", error_id))
    assert sorted(
        map(tuple, launch_error_logs(spark, tables.folder).collect())
    ) == sorted(expected)


def test_launch_logs_handle_edge_case_summaries(spark, tables_dir):
    logs = group_rows(
        collect_dicts(launch_error_logs(spark, tables_dir).filter("build_id = 'b1'")),
        "error_key",
    )

    def get_log_lines(key: str) -> dict[int, str]:
        return {
            row["line_no"]: f"{row['level']} {row['message']}" for row in logs[(key,)]
        }

    assert get_log_lines("k") == {
        1: "WARN Request name: Home",
        7: "WARN Error_message: ",
        8: "WARN Response code: 404",
        9: "WARN Response 1: it's;;\nResponse 2: \\\"both\\\" 'kinds'\\;;\nResponse 3: ;;\n"
        "Response 4: \t\n\r\x00\x7f\u00a0\u200b\U000e0001;;\nResponse 5: ü🛒;;\n",
        6: "WARN Error count: 0",
        10: "ERROR Home_404",
    }
    assert get_log_lines("short") == {
        6: "WARN Error count: 0",
        7: 'WARN Error_message: < \\" \\"%3a:\\"',
        10: "ERROR ",
    }
    assert get_log_lines("count0") == {
        6: "WARN Error count: 10",
        9: "WARN Response: ",
        10: "ERROR ",
    }
