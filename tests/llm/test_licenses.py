import random
import textwrap
from itertools import pairwise

import pytest

from loadsift.llm.license_templates import (
    LicenseTemplate,
    read_templates,
    standard_templates,
)
from loadsift.llm.licenses import LicenseMatcher, scan_licenses
from tests.llm.corpus import (
    create_documents_df,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

MATCHER = LicenseMatcher(standard_templates(), 0.8)


def detect_licenses(text: str) -> list[str]:
    return [match[0] for match in MATCHER.matches(text)]


def test_identifies_each_template_in_source_comment():
    for template in standard_templates():
        comment = textwrap.fill(
            template.text.upper(), 40, initial_indent=" * ", subsequent_indent=" * "
        )
        [match] = MATCHER.matches(
            f"{generate_text('aa', 40, 1)}\n{comment}\n{generate_text('bb', 40, 1)}"
        )
        assert match[:3] == (template.license, template.category, 1.0)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0"],
        ),
        (
            "Licenced under the GNU Lesser General Public Licence, version 3",
            ["LGPL-3.0"],
        ),
        (
            "All rights reserved. Released under the MIT License.",
            ["MIT", "LicenseRef-All-Rights-Reserved"],
        ),
        ("Available under CC BY-NC-SA 4.0", ["CC-BY-NC-SA-4.0"]),
        ("Licensed under the Apache License, Version 1.1", []),
        (
            "She was released under the terms of the treaty, and all rights were hers.",
            [],
        ),
    ],
)
def test_detects_notices_without_false_positives(text, expected):
    assert detect_licenses(text) == expected


def test_edited_license_still_matches():
    text = (
        standard_templates()[0]
        .text.replace("THE AUTHORS OR", "EXAMPLE LTD OR")
        .replace("merge, publish,", "")
    )
    [(license_id, _, dice_score, _, _)] = MATCHER.matches(text)
    assert license_id == "MIT" and 0.9 < dice_score < 1
    assert detect_licenses(text[: len(text) // 2]) == []


def test_size_bound_pruning_matches_brute_force():
    rng, num_matched = random.Random(1), 0
    for _ in range(400):
        template_words = rng.sample("abcdefghijklmnop", rng.randint(3, 14))
        words = [
            rng.choice("uvwxyz") if rng.random() < 0.12 else word
            for word in [*"xyz", *template_words, *"zyx"]
        ]
        template_bigrams = set(pairwise(template_words))
        windows = [
            set(pairwise(words[start:stop]))
            for stop in range(len(words) + 1)
            for start in range(stop)
        ]
        best_score = max(
            2 * len(window & template_bigrams) / (len(window) + len(template_bigrams))
            for window in windows
        )
        matches = LicenseMatcher(
            [LicenseTemplate("X", "permissive", " ".join(template_words))], 0.7
        ).matches(" ".join(words))
        assert bool(matches) == (best_score >= 0.7)
        assert all(0.7 <= match[2] <= best_score for match in matches)
        num_matched += bool(matches)
    assert 100 < num_matched < 380


def test_breaks_ties_by_license_id():
    identical_templates = [
        LicenseTemplate(name, "permissive", "free for all") for name in ("B", "A")
    ]
    assert LicenseMatcher(identical_templates, 0.8).matches("Free for all!") == [
        ("A", "permissive", 1.0, 0, 12)
    ]


def test_handles_edge_case_long_and_duplicate_rows(spark):
    notice = "Released under the MIT License"
    long_text = f"İ🦜 {generate_text('aa', 200_000, 1)} {notice}."
    df = with_conflicting_columns(
        create_documents_df(
            spark, [None, "", "no notice", long_text, f"{notice}. " * 3000]
        ),
        "license",
        "matches",
    )
    result = collect_sorted(scan_licenses(df.union(df)))
    assert result[::2] == result[1::2]
    assert [(row.license, row.licenses, len(row.matches)) for row in result[::2]] == [
        *[(None, [], 0)] * 3,
        ("MIT", ["MIT"], 1),
        ("MIT", ["MIT"], 3000),
    ]
    assert long_text[result[6].matches[0].start : result[6].matches[0].end] == notice
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_long_templates_from_directory_match_edited_copies(spark, tmp_path):
    # Synthetic licences: version 2 replaces the last 10% of version 1.
    v1_text = generate_text("bb", 3000, 1)
    v2_text = f"{v1_text[: len(v1_text) * 9 // 10]} {generate_text('cc', 300, 2)}"
    for category, name, text in [
        ("copyleft", "Own-1.0", v1_text),
        ("restricted", "Own-2.0", v2_text),
    ]:
        (tmp_path / category).mkdir()
        (tmp_path / category / f"{name}.txt").write_text(text, "utf-8")
    edited = " ".join(
        "edited" if i % 50 == 7 else word for i, word in enumerate(v2_text.split())
    )
    texts = [
        f"{generate_text('dd', 500, 3)}\n{v1_text.upper()}",
        edited,
        v1_text[: len(v1_text) // 3],
    ]
    result = collect_sorted(
        scan_licenses(create_documents_df(spark, texts), read_templates(tmp_path))
    )
    assert [row.licenses for row in result] == [["Own-1.0"], ["Own-2.0"], []]
    assert [row.category for row in result] == ["copyleft", "restricted", None]
    with pytest.raises(FileNotFoundError):
        read_templates(tmp_path / "copyleft")
