"""Licence detection: match normalised text passages to templates using the Dice coefficient of their word bigrams.

Two sets can only reach a coefficient of t if each has at least t / (2 - t) times as many bigrams as the other, and they
share that many. These size bounds prune nearly all templates for a document, and nearly all passages for the rest.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsift.llm.batches import add_columns, as_strings
from loadsift.llm.license_templates import LicenseTemplate, standard_templates

_WORD = re.compile(r"[^\W\d_]+|\d+")
_MATCH_SCHEMA = (
    "struct<license: string, category: string, dice: double, start: long, end: long>"
)

Bigram = tuple[str, str]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    *,
    text_column: str = "text",
    threshold: float = 0.8,
) -> DataFrame:
    """Add licence matches: passages anywhere in a text whose Dice coefficient with a template is at least `threshold`.

    `matches` lists them with their code point offsets (zero-based, end-exclusive), ranked by shared minus differing
    bigrams. Where passages overlap, only the best is kept; ties are broken by earliest position, then by licence id.
    `license`, `category` and `dice` come from the top match, and `licenses` holds the sorted distinct licence ids.

    Matching ignores case, punctuation, line breaks and the "licence"/"license" spelling. Null, empty and unmatched
    texts get empty lists and nulls. Duplicate rows get identical results, and existing columns with the output names
    are overwritten.
    """
    matcher = LicenseMatcher(
        standard_templates() if templates is None else templates, threshold
    )

    def scan_batch(texts: pa.Array) -> Iterable:
        return [[matcher.matches(text) for text in as_strings(texts)]]

    top_match_columns = {
        name: F.get("matches", 0)[name] for name in ("license", "category", "dice")
    }
    scanned = add_columns(
        documents, [text_column], f"matches array<{_MATCH_SCHEMA}>", scan_batch
    )
    return scanned.withColumns(
        {
            **top_match_columns,
            "licenses": F.expr("array_sort(array_distinct(matches.license))"),
        }
    )


def normalise(text: str) -> str:
    """Lowercase the text and standardise "licence" to "license", preserving character offsets."""
    return (
        text.replace("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}", "I")
        .lower()
        .replace("licenc", "licens")
    )


def tokenize_words(text: str) -> list[str]:
    """Normalise the text and split it into runs of letters or runs of digits."""
    return _WORD.findall(normalise(text))


class _Passage(NamedTuple):
    evidence: int
    dice: float
    first_word: int
    last_word: int
    template: LicenseTemplate


class _CompiledTemplate:
    """A template with its bigrams and size bounds precomputed for a given threshold."""

    def __init__(self, template: LicenseTemplate, threshold: float):
        words = tokenize_words(template.text)
        if len(words) < 2:
            raise ValueError(
                f"A template of {template.license} has fewer than two words"
            )
        min_size_ratio = threshold / (2 - threshold) - 1e-9
        self.template = template
        self.threshold = threshold
        self.bigrams = frozenset(pairwise(words))
        self.key_phrases = [
            f" {' '.join(tokenize_words(phrase))} " for phrase in template.key_phrases
        ]
        self.fewest_shared = len(self.bigrams) * min_size_ratio
        self.longest_passage = int((len(words) - 1) / min_size_ratio)

    def passages(
        self, words: list[str], indexed_bigrams: list[tuple[int, Bigram]]
    ) -> Iterator[_Passage]:
        """Yield the best passage from the start of each run of template bigrams; no other start can score higher."""
        hits = [
            position for position, bigram in indexed_bigrams if bigram in self.bigrams
        ]
        for index, start in enumerate(hits):
            end_index = bisect_left(hits, start + self.longest_passage)
            if (
                index and hits[index - 1] == start - 1
            ) or end_index - index < self.fewest_shared:
                continue
            for passage in sorted(
                self._extend(words, start, hits[end_index - 1]),
                key=lambda candidate: -candidate.dice,
            ):
                passage_text = f" {' '.join(words[start : passage.last_word + 1])} "
                if all(phrase in passage_text for phrase in self.key_phrases):
                    yield passage
                    break

    def _extend(
        self, words: list[str], start: int, last_hit: int
    ) -> Iterator[_Passage]:
        seen, num_shared = set(), 0
        for last_word, bigram in enumerate(
            pairwise(words[start : last_hit + 2]), start + 1
        ):
            is_new_match = bigram in self.bigrams and bigram not in seen
            seen.add(bigram)
            num_shared += is_new_match
            total_size = len(seen) + len(self.bigrams)
            if is_new_match and 2 * num_shared / total_size >= self.threshold:
                yield _Passage(
                    3 * num_shared - total_size,
                    2 * num_shared / total_size,
                    start,
                    last_word,
                    self.template,
                )


class LicenseMatcher:
    """Matches licence templates against one text at a time."""

    def __init__(self, templates: Iterable[LicenseTemplate], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        patterns = (_CompiledTemplate(template, threshold) for template in templates)
        self._patterns = sorted(patterns, key=lambda pattern: pattern.fewest_shared)
        self._fewest_shared = [pattern.fewest_shared for pattern in self._patterns]
        self._bigrams = frozenset().union(
            *(pattern.bigrams for pattern in self._patterns)
        )

    def matches(self, text: str) -> list[tuple[str, str, float, int, int]]:
        """Return (licence id, category, Dice coefficient, start, end) for each matching passage, best first."""
        words = tokenize_words(text)
        shared = self._bigrams.intersection(pairwise(words))
        size_filtered = self._patterns[: bisect_right(self._fewest_shared, len(shared))]
        candidates = [
            pattern
            for pattern in size_filtered
            if len(shared & pattern.bigrams) >= pattern.fewest_shared
        ]
        if not candidates:
            return []

        indexed_bigrams = [
            (position, bigram)
            for position, bigram in enumerate(pairwise(words))
            if bigram in shared
        ]
        passages = [
            passage
            for pattern in candidates
            for passage in pattern.passages(words, indexed_bigrams)
        ]
        passages.sort(
            key=lambda passage: (
                -passage.evidence,
                passage.first_word,
                passage.template.license,
            )
        )
        boundaries = {
            position
            for passage in passages
            for position in (passage.first_word, passage.last_word)
        }
        spans = {
            position: word.span()
            for position, word in enumerate(_WORD.finditer(normalise(text)))
            if position in boundaries
        }
        matched_positions, matches = set(), []
        for _, dice, first, last, template in passages:
            if matched_positions.isdisjoint(range(first, last + 1)):
                matched_positions.update(range(first, last + 1))
                matches.append(
                    (
                        template.license,
                        template.category,
                        dice,
                        spans[first][0],
                        spans[last][1],
                    )
                )
        return matches
