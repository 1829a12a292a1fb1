import random
from collections import Counter
from os.path import commonprefix

import pytest

from loadsift.llm import suffix_array as suffixes
from loadsift.llm.line_dedup import remove_repeated_lines
from loadsift.scratch import Workspace
from tests.llm.corpus import (
    create_documents_df,
    collect_sorted,
    with_conflicting_columns,
)


def random_sequences(seed: int) -> list[list[str]]:
    """Generate sequences over a small alphabet, including edited copies and periodic patterns."""
    rng = random.Random(seed)
    sequences = [
        rng.choices(["a", "bb", "ccccc"], k=rng.randint(1, 22)) for _ in range(14)
    ]
    for i in range(16):
        copy = rng.choice(sequences)[rng.randrange(3) :]
        copy.insert(rng.randint(0, len(copy)), rng.choice(["a", f"only{i}"]))
        sequences.append(copy)
    sequences += [
        ["a"] * 17,
        ["a"] * 16,
        ["a", "bb"] * 8,
        ["a", "bb"] * 4,
        sequences[0],
        sequences[0],
    ]
    rng.shuffle(sequences)
    return sequences


def brute_force_line_dedup(
    sequences: list[list[str]], min_lines: int, min_chars: int
) -> list[str]:
    seen_suffixes, texts = [[]], []
    for lines in sequences:
        removed = set()
        for start in range(len(lines)):
            run = max(
                (commonprefix([lines[start:], suffix]) for suffix in seen_suffixes),
                key=len,
            )
            if len(run) >= min_lines and sum(map(len, run)) >= min_chars:
                removed.update(range(start, start + len(run)))
            seen_suffixes.append(lines[start:])
        texts.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
    return texts


@pytest.fixture
def small_blocks(monkeypatch, small_partitions):
    monkeypatch.setattr(suffixes, "SUFFIXES_PER_BLOCK", 16)
    monkeypatch.setattr(suffixes, "BLOCKS_PER_MERGE", 6)


def test_suffix_array_is_sorted_and_lcp_array_is_correct(spark, small_blocks):
    rows = [
        (doc, pos, symbol)
        for doc, sequence in enumerate(random_sequences(1))
        for pos, symbol in enumerate(sequence)
    ]
    with Workspace(spark) as workspace:
        symbols_df = spark.createDataFrame(rows, "doc long, pos long, symbol string")
        spans_df = workspace.save(suffixes.find_repeated_spans(symbols_df, workspace))
        suffix_array_df, count = suffixes.build_suffix_array(spans_df, workspace)
        lcp_rows = collect_sorted(
            suffixes.build_lcp_array(suffix_array_df, spans_df, workspace), "rank"
        )
        rows_by_pos = {(row.doc, row.pos): row for row in spans_df.collect()}
    suffix_symbols = [
        [rows_by_pos[doc, pos + n].name for n in range(rows_by_pos[doc, pos].remaining)]
        for _, doc, pos, _ in lcp_rows
    ]
    assert [row.rank for row in lcp_rows] == list(range(count)) and count == len(
        rows_by_pos
    )
    assert suffix_symbols == sorted(suffix_symbols)
    assert [row.lcp for row in lcp_rows] == [
        len(commonprefix(pair)) for pair in zip([[], *suffix_symbols], suffix_symbols)
    ]


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 20), (5, 0)])
def test_line_dedup_matches_brute_force(spark, small_blocks, min_lines, min_chars):
    sequences = random_sequences(min_lines + 1)
    df = create_documents_df(spark, map("\n".join, sequences))
    result = collect_sorted(
        remove_repeated_lines(df, min_lines=min_lines, min_chars=min_chars)
    )
    assert [row.text for row in result] == brute_force_line_dedup(
        sequences, min_lines, min_chars
    )


def test_handles_edge_case_texts_and_reports_removed_runs(spark):
    long_line = "é" * 1_000_000
    texts = [
        None,
        "",
        "\n\n",
        "one\ntwo\n}\nthree",
        "new\n one\r\n\ntwo\n}\n\nend\n",
        "}\nthree",
        long_line,
        f"x\n{long_line}",
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, texts), "doc", "runs", "n_lines", "others"
    )
    result = remove_repeated_lines(df, min_chars=7)
    assert result.columns[:5] == ["doc_id", "doc", "runs", "others", "odd.name"]
    assert [row[5:] for row in collect_sorted(result)] == [
        (None, 0, 0, []),
        ("", 0, 0, []),
        ("\n\n", 3, 0, []),
        ("one\ntwo\n}\nthree", 4, 0, []),
        ("new\n\nend\n", 8, 4, [(2, 5)]),
        ("}\nthree", 2, 0, []),
        (long_line, 1, 0, []),
        ("x", 2, 1, [(2, 2)]),
    ]


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (2, "b\na"), (2, "a\nc"), (None, "a"), (3, "c\nd")]
    rows = spark.createDataFrame(rows, "key int, body string")
    result = remove_repeated_lines(
        rows, id_column="key", text_column="body", min_chars=1
    ).collect()
    assert Counter(row[:2] for row in result) == {
        (1, "a"): 2,
        (2, "b"): 1,
        (2, "c"): 1,
        (None, "a"): 1,
        (3, "d"): 1,
    }


def test_handles_empty_input(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []
