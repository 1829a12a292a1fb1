import random
import sys
from datetime import UTC, datetime
from difflib import SequenceMatcher
from functools import reduce
from itertools import product
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadsift.functions import numbers, text, times
from loadsift.functions.labels import dashboard_class, summary_class, parse_boolean
from loadsift.functions.similarity import Model
from loadsift.functions.sql import literal, concat_templates, template


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(
        expression: str, values: list, data_type: pa.DataType | None = None
    ) -> list:
        df = spark.createDataFrame(pa.table({"x": pa.array(values, data_type)}))
        return df.selectExpr(expression).toArrow().column(0).to_pylist()

    return evaluate_expression


def test_literals_and_templates_preserve_special_characters(evaluate):
    special_text = 'it\'s \\n "${spark.app.name}" 100% \n'
    assert evaluate(literal(special_text), [0]) == [special_text]
    assert evaluate(template("{a} ${x} '${y}'", y="x + 1"), [1, None]) == [
        "{a} 1 '2'",
        None,
    ]
    assert evaluate(concat_templates(["head", " [${x}]"]), [1, None]) == [
        "head [1]",
        "head",
    ]


def test_exact_halves_round_away_from_zero(evaluate):
    assert evaluate(numbers.ratio("x", "1000", 2), [3125, -3125, 2675, 1005, 4]) == [
        3.13,
        -3.13,
        2.68,
        1.01,
        0.0,
    ]
    assert evaluate(numbers.percent("1", "x"), [3, 0]) == [33.33, None]


def test_formats_numbers_without_scientific_notation(evaluate):
    values = [20.0, 12.5, 0.00001, 123456789012.0, 0.1 + 0.2]
    expected = ["20.0", "12.5", "0.00001", "123456789012.0", "0.30000000000000004"]
    assert evaluate(numbers.format_decimal("x"), values) == expected
    assert evaluate(numbers.format_compact_number("x"), values) == [
        value.removesuffix(".0") for value in expected
    ]


def test_formats_timestamps_in_utc(evaluate):
    timestamps = [
        datetime(2025, 3, 4, 5, 6, 7, micros, UTC) for micros in (0, 89_000, 1)
    ]
    assert evaluate(times.format_utc_timestamp("x"), timestamps) == [
        f"2025-03-04T05:06:07{fraction}Z" for fraction in ("", ".089", ".000001")
    ]


def test_dashboards_and_summaries_classify_status_codes_differently(evaluate):
    codes = ["200", "5", "603", "999", "", None]
    assert evaluate(dashboard_class("x"), codes) == [
        "2xx",
        "5xx",
        "NaN",
        "NaN",
        "NaN",
        "NaN",
    ]
    assert evaluate(summary_class("x"), codes) == [
        "2xx",
        "5xx",
        None,
        "NaN",
        "NaN",
        "NaN",
    ]


def test_parses_boolean_strings(evaluate):
    assert evaluate(parse_boolean("x"), ["YES", "1", "f", None, " yes", ""]) == [
        True,
        True,
        False,
        False,
        None,
        None,
    ]


def test_list_formatting_matches_python_repr(evaluate):
    all_chars = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    rng = random.Random(1)
    lists = [
        [],
        [None, ""],
        *(
            ["".join(all_chars[start : start + 4096])]
            for start in range(0, len(all_chars), 4096)
        ),
        *(
            ["".join(rng.choices("a '\"\\\t\n\x00\u2028", k=5)) for _ in range(2)]
            for _ in range(300)
        ),
    ]
    assert evaluate(text.python_list_repr("x"), lists) == [
        str(value) for value in lists
    ]
    short_lists = [[], [""], ["a\nb"], None]
    assert evaluate(text.python_list_repr_inner("x"), short_lists) == [
        "",
        "",
        "a\\nb",
        None,
    ]


def test_log_decoding_is_ordered_and_case_sensitive(evaluate):
    escaped = [
        "&#39; &#47; %3A %2F %2E &amp; &gt; %7C &lt;",
        "&amp;lt; &amp;quot; &quot; %3a",
    ]
    assert evaluate(text.decode_for_log("x"), escaped) == [
        "' / : / . & > | <",
        '< &quot; \\" %3a',
    ]


def test_escaped_text_parses_as_xml(evaluate):
    [escaped] = evaluate(text.xml_escape("x"), ['<a b="c">&amp;\t\r\n\x00\uffff🛒'])
    parsed = ElementTree.fromstring(f'<x y="{escaped}">{escaped}</x>')
    assert parsed.text == parsed.get("y") == '<a b="c">&amp;\t\r\n\ufffd\ufffd🛒'


def test_text_functions_match_python_with_and_without_special_characters(evaluate):
    # Synthetic fragments of malformed text.
    fragments = [
        "",
        *"a&%<>'\"\\\t\n\r\x00\x7fé🛒",
        "&amp;",
        "lt;",
        "%3A",
        "7C",
        "&quot;",
    ]
    texts = ["".join(parts) for parts in product(fragments, repeat=3)]
    decoded = [
        reduce(lambda acc, pair: acc.replace(*pair), text.LOG_DECODING, value)
        for value in texts
    ]
    assert evaluate(text.decode_for_log("x"), [*texts, None]) == [*decoded, None]
    entities = {'"': "&quot;", "\t": "&#9;", "\n": "&#10;", "\r": "&#13;", "\x00": "�"}
    assert evaluate(text.xml_escape("x"), [*texts, None]) == [
        *(escape(value, entities) for value in texts),
        None,
    ]
    lists = [[value] for value in [*texts, None]]
    assert evaluate(text.python_list_repr_inner("x"), lists) == [
        str(value)[2:-2] for value in lists
    ]


@st.composite
def text_pairs(draw):
    """Generate two texts from shared fragments. Texts of 200+ characters contain both difflib "popular" and rare characters."""
    fragments = draw(
        st.lists(st.text("aaaabbb  cdefghijklm🛒", max_size=40), min_size=1, max_size=8)
    )
    return tuple(
        "".join(draw(st.lists(st.sampled_from(fragments), max_size=25)))
        for _ in range(2)
    )


@settings(max_examples=500, deadline=None, database=None)
@given(text_pairs(), st.sampled_from([0.0, 0.5, 0.7, 1.0]))
def test_similarity_matches_difflib(pair, threshold):
    candidate, reference = pair
    expected = SequenceMatcher(None, candidate, reference).ratio()
    assert Model(reference).similarity(candidate) == expected
    assert Model(reference).resembles(candidate, threshold) == (expected > threshold)
