"""Ratcliff/Obershelp string similarity, the only metric here that can't be written as a Spark expression.

Scores equal `difflib.SequenceMatcher(None, text, model).ratio()`, where `model` is the reference text. Matches are
found with `str` substring search instead of a position index, which matters most for response bodies of tens of
kilobytes.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts with a similarity above this threshold are treated as the same error.
SIMILARITY_THRESHOLD = 0.7

# In reference texts at least this long, characters with a frequency above 1% can't start a match (difflib's autojunk).
_LONG_TEXT_MIN_CHARS = 200
_MATCH_RUN_PATTERN = re.compile(b"\x01+")
_HISTOGRAM_BINS = 128
# Computing the LCS over this many reference characters costs about as much as one exact comparison.
_CHARS_PER_COMPARISON = 4000

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Model:
    """A reference text to compare others against. The metric is asymmetric, so the choice of reference matters."""

    def __init__(self, text: str):
        self.text = text
        max_count = (
            1 + len(text) // 100 if len(text) >= _LONG_TEXT_MIN_CHARS else len(text)
        )
        self._anchors = {
            char for char, count in Counter(text).items() if count <= max_count
        }

    def similarity(self, text: str) -> float:
        """Return twice the number of matching characters divided by the combined length of both texts."""
        *_, (score, _) = self._bounds(text)
        return score

    def resembles(self, text: str, threshold: float) -> bool:
        """Return whether the similarity exceeds `threshold`, stopping early once the bounds determine the result."""
        return next(
            low > threshold
            for low, high in self._bounds(text)
            if low > threshold or high <= threshold
        )

    def _bounds(self, text: str) -> Iterator[tuple[float, float]]:
        """Yield progressively tighter (lower, upper) bounds on the similarity. In the final pair, both are equal."""
        if text == self.text:
            yield 1.0, 1.0
            return
        total_length = len(text) + len(self.text)
        pending = [(text, bytes(map(self._anchors.__contains__, text)), self.text)]
        matched = 0
        max_remaining = min(len(text), len(self.text))
        while pending:
            yield 2 * matched / total_length, 2 * (
                matched + max_remaining
            ) / total_length
            query, anchor_mask, reference = pending.pop()
            max_remaining -= min(len(query), len(reference))
            i, j, size = _longest_match(query, anchor_mask, reference)
            matched += size
            for query_slice, ref_slice in (slice(i), slice(j)), (
                slice(i + size, None),
                slice(j + size, None),
            ):
                query_part = query[query_slice]
                ref_part = reference[ref_slice]
                if size and query_part and ref_part:
                    pending.append((query_part, anchor_mask[query_slice], ref_part))
                    max_remaining += min(len(query_part), len(ref_part))
        yield 2 * matched / total_length, 2 * matched / total_length


class SimilarityIndex:
    """An index of reference texts that prunes candidates in bulk using two cheap upper bounds on the similarity."""

    def __init__(self, texts: Sequence[str] = ()):
        self.members = [Model(text) for text in texts]
        self._histograms = np.array(
            [_char_histogram(text) for text in texts], np.int64
        ).reshape(-1, _HISTOGRAM_BINS)
        self._subsequences = BitParallelLcs()

    def add(self, text: str) -> None:
        self.members.append(Model(text))
        self._histograms = np.vstack([self._histograms, _char_histogram(text)])

    def candidates(self, text: str, threshold: float) -> np.ndarray:
        """Return the indices of the references that may match `text` in either direction, highest upper bound first.

        The number of matching characters is bounded by both the character histogram overlap and the LCS length.
        """
        ref_lengths = self._histograms.sum(axis=1)
        total_lengths = ref_lengths + len(text)
        overlap = np.minimum(self._histograms, _char_histogram(text)).sum(axis=1)
        if (
            np.count_nonzero(2 * overlap > threshold * total_lengths) - 2
        ) * _CHARS_PER_COMPARISON > ref_lengths.sum():
            for model in self.members[len(self._subsequences) :]:
                self._subsequences.add(model.text)
            overlap = self._subsequences.longest(text)
        upper_bounds = np.where(
            total_lengths, 2 * overlap / np.maximum(total_lengths, 1), 1
        )
        indices = np.flatnonzero(upper_bounds > threshold)
        return indices[np.argsort(-upper_bounds[indices])]

    def resemble(self, text: str, threshold: float) -> bool:
        """Return whether `text` is similar to any reference text."""
        return any(
            self.members[i].resembles(text, threshold)
            for i in self.candidates(text, threshold)
        )


class BitParallelLcs:
    """Bit-parallel longest common subsequence (LCS) lengths against many texts at once (Crochemore et al., 2001).

    The texts are packed into one integer, one bit per character, with a guard bit after each to stop carry propagation.
    """

    def __init__(self):
        self._places_of: Counter[str] = Counter()
        self._all_places, self._starts = 0, [0]

    def __len__(self) -> int:
        return len(self._starts) - 1

    def add(self, text: str) -> None:
        char_masks, offset = Counter(), self._starts[-1]
        for position, char in enumerate(text):
            char_masks[char] |= 1 << position
        for char, mask in char_masks.items():
            self._places_of[char] |= mask << offset
        self._all_places |= ((1 << len(text)) - 1) << offset
        self._starts.append(offset + len(text) + 1)

    def longest(self, text: str) -> np.ndarray:
        """Return the LCS length between `text` and each added text."""
        unmatched = self._all_places
        for char in text:
            hits = unmatched & self._places_of[char]
            unmatched = ((unmatched + hits) | (unmatched ^ hits)) & self._all_places
        matched = (unmatched ^ self._all_places).to_bytes(
            self._starts[-1] // 8 + 1, "little"
        )
        bits = np.unpackbits(np.frombuffer(matched, np.uint8), bitorder="little")
        return np.add.reduceat(bits, self._starts[:-1], dtype=np.int64)


def _char_histogram(text: str) -> np.ndarray:
    return np.bincount(
        np.frombuffer(text.encode("utf-32-le"), np.int32) % _HISTOGRAM_BINS,
        minlength=_HISTOGRAM_BINS,
    )


def _longest_match(
    query: str, anchor_mask: bytes, reference: str
) -> tuple[int, int, int]:
    """Find the first longest common substring of anchor characters and extend it over adjacent matching characters.

    Return its start in `query`, its start in `reference` and its length.
    """
    query_start = size = 0
    for run in _MATCH_RUN_PATTERN.finditer(anchor_mask):
        for stop in range(run.start() + size + 1, run.end() + 1):
            if query[stop - size - 1 : stop] in reference:
                size += 1
                query_start = stop - size
    ref_start = reference.find(query[query_start : query_start + size])
    while (
        query_start and ref_start and query[query_start - 1] == reference[ref_start - 1]
    ):
        query_start = query_start - 1
        ref_start = ref_start - 1
        size = size + 1
    max_size = min(len(query) - query_start, len(reference) - ref_start)
    while size < max_size and query[query_start + size] == reference[ref_start + size]:
        size += 1
    return query_start, ref_start, size


def select_dissimilar(
    texts: Sequence[str], indices: Sequence[int], threshold: float, limit: int | None
) -> list[int]:
    """Greedily select the `indices` whose text is not similar to any already selected, up to `limit` if given.

    Selected texts are indexed lazily, only when a comparison is needed, because most lists are too short to need one.
    """
    selected = list(indices[:1])[:limit]
    similarity_index = SimilarityIndex()
    for i in indices[1:]:
        if len(selected) == limit:
            break
        if len(similarity_index.members) < len(selected):
            similarity_index.add(texts[selected[-1]])
        if not similarity_index.resemble(texts[i], threshold):
            selected.append(i)
    return selected


def similarity(text: str, model: str) -> Column:
    """Compute the similarity of the string column `text` to the reference column `model`."""

    @F.arrow_udf("DOUBLE")
    def similarity_udf(texts: pa.Array, references: pa.Array) -> pa.Array:
        get_model = lru_cache(1024)(Model)
        pairs = zip(texts.to_pylist(), references.to_pylist())
        return pa.array(
            [get_model(reference).similarity(query) for query, reference in pairs],
            pa.float64(),
        )

    return similarity_udf(text, model)


def dissimilar_to_all(texts: str, references: str, threshold: float) -> Column:
    """For each element of the array column `texts`, return whether it is dissimilar to all of `references`."""

    @F.arrow_udf("ARRAY<BOOLEAN>")
    def is_dissimilar_udf(batches: pa.Array, reference_lists: pa.Array) -> pa.Array:
        get_index = lru_cache(64)(SimilarityIndex)
        flags = [
            [
                not get_index(tuple(reference_texts)).resemble(query, threshold)
                for query in batch
            ]
            for batch, reference_texts in zip(
                batches.to_pylist(), reference_lists.to_pylist()
            )
        ]
        return pa.array(flags, pa.list_(pa.bool_()))

    return is_dissimilar_udf(texts, references)


def dissimilar_indices(
    fields: str, threshold: float, limit: int | None = None
) -> Column:
    """Deduplicate items by similarity in stages. `fields` is an array column with one array of item texts per stage.

    Each stage filters the previous stage's selection, dropping items whose text is similar to one it has already
    selected. The result contains the selected zero-based indices for each stage.
    """

    def select_by_stage(stages: list[list[str]]) -> Iterator[list[int]]:
        indices = range(len(stages[0]))
        for texts in stages:
            indices = select_dissimilar(texts, indices, threshold, limit)
            yield indices

    @F.arrow_udf("ARRAY<ARRAY<INT>>")
    def dissimilar_indices_udf(groups: pa.Array) -> pa.Array:
        return pa.array(
            [list(select_by_stage(stages)) for stages in groups.to_pylist()],
            pa.list_(pa.list_(pa.int32())),
        )

    return dissimilar_indices_udf(F.expr(fields))


def similarity_component_ids(texts: str, split: str, threshold: float) -> Column:
    """Label each element of an array column with the smallest index in its connected component of similar elements.

    Two elements are linked if they are similar in either direction. If the `split` column is positive, only elements
    on opposite sides of that index are compared. Pairs already connected or sharing too few characters are skipped.
    """

    def find_components(members: list[str], split_index: int) -> np.ndarray:
        index = SimilarityIndex(members[: split_index or None])
        roots = np.arange(len(members))
        for i in range(split_index, len(members)):
            candidates = index.candidates(members[i], threshold)
            candidates = candidates[candidates < (split_index or i)]
            current = Model(members[i])
            while candidates.size:
                j, candidates = candidates[0], candidates[1:]
                if index.members[j].resembles(
                    current.text, threshold
                ) or current.resembles(members[j], threshold):
                    roots[roots == max(roots[j], roots[i])] = min(roots[j], roots[i])
                    candidates = candidates[roots[candidates] != roots[i]]
        return roots

    @F.arrow_udf("ARRAY<INT>")
    def component_ids_udf(groups: pa.Array, split_indices: pa.Array) -> pa.Array:
        return pa.array(
            map(find_components, groups.to_pylist(), split_indices.to_pylist()),
            pa.list_(pa.int32()),
        )

    return component_ids_udf(texts, split)
