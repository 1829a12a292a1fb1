"""Least-squares binary segmentation of integer series in exact arithmetic, which would overflow Spark's DECIMAL(38)."""

from __future__ import annotations

import sys
from collections.abc import Iterable
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A candidate split, represented by the count and sum of the values before it.
PrefixSum = tuple[int, int]

_PREFIX_SUMS_TYPE = "ARRAY<STRUCT<count: BIGINT, sum: BIGINT>>"
_SPLITS_TYPE = "ARRAY<STRUCT<rows_before: BIGINT, level: INT, mean_before: DOUBLE, mean_after: DOUBLE>>"
_ARROW_PREFIX_SUMS_TYPE = pa.list_(pa.struct({"count": pa.int64(), "sum": pa.int64()}))
_ARROW_SPLITS_TYPE = pa.list_(
    pa.struct(
        {
            "rows_before": pa.int64(),
            "level": pa.int32(),
            "mean_before": pa.float64(),
            "mean_after": pa.float64(),
        }
    )
)


class BinarySegmenter:
    """Finds splits with at least `min_side` values per side whose larger mean exceeds `min_ratio` times the smaller."""

    def __init__(self, min_side: int, min_ratio: float):
        self.min_side = min_side
        self.min_ratio = Fraction(str(min_ratio))

    def all_cuts(self, values_col: str) -> Column:
        """Return the accepted splits of an array column at every recursion level, starting at level 0."""

        @F.arrow_udf(_SPLITS_TYPE)
        def segment_udf(series: pa.Array) -> pa.Array:
            return pa.array(map(self._segment, series.to_pylist()), _ARROW_SPLITS_TYPE)

        return segment_udf(values_col)

    def best_in_block(
        self, values_col: str, prefix_col: str, totals_col: str
    ) -> Column:
        """Return the best split within a block of values, as an array of at most one prefix sum.

        `prefix_col` and `totals_col` are (count, sum) structs for the values before the block and its whole segment.
        """

        def find_best_split(
            block: list[int], start: PrefixSum, end: PrefixSum
        ) -> list[PrefixSum]:
            return self._best(
                enumerate(accumulate(block, initial=start[1]), start[0]), end
            )

        @F.arrow_udf(_PREFIX_SUMS_TYPE)
        def best_split_udf(
            blocks: pa.Array, starts: pa.Array, ends: pa.Array
        ) -> pa.Array:
            splits = map(
                find_best_split,
                blocks.to_pylist(),
                _to_prefix_sums(starts.to_pylist()),
                _to_prefix_sums(ends.to_pylist()),
            )
            return pa.array(splits, _ARROW_PREFIX_SUMS_TYPE)

        return best_split_udf(values_col, prefix_col, totals_col)

    def accepted_among(self, candidates_col: str, totals_col: str) -> Column:
        """Return the best split among ascending prefix sums as a one-element array, or an empty array if rejected."""

        @F.arrow_udf(_SPLITS_TYPE)
        def accepted_split_udf(candidate_lists: pa.Array, ends: pa.Array) -> pa.Array:
            segments = zip(
                candidate_lists.to_pylist(), _to_prefix_sums(ends.to_pylist())
            )
            return pa.array(
                [
                    self._accepted(_to_prefix_sums(candidates), end, 0)
                    for candidates, end in segments
                ],
                _ARROW_SPLITS_TYPE,
            )

        return accepted_split_udf(candidates_col, totals_col)

    def _segment(self, values: list[int]) -> list[tuple]:
        splits, segments = [], [(0, len(values), 0)]
        while segments:
            start, stop, level = segments.pop()
            segment = values[start:stop]
            for count, *rest in self._accepted(
                enumerate(accumulate(segment), 1), (len(segment), sum(segment)), level
            ):
                splits.append((start + count, *rest))
                segments += [
                    (start, start + count, level + 1),
                    (start + count, stop, level + 1),
                ]
        return splits

    def _accepted(
        self, candidates: Iterable[PrefixSum], totals: PrefixSum, level: int
    ) -> list[tuple]:
        for count, left_sum in self._best(candidates, totals):
            means = Fraction(left_sum, count), Fraction(
                totals[1] - left_sum, totals[0] - count
            )
            if max(means) > self.min_ratio * min(means):
                return [(count, level, *map(float, means))]
        return []

    def _best(
        self, candidates: Iterable[PrefixSum], totals: PrefixSum
    ) -> list[PrefixSum]:
        """Find the split that minimizes squared error by maximizing the gain (n * s - k * S)^2 / (k * (n - k))."""
        size, total = totals
        best, best_numerator, best_denominator = [], -1, 1
        for count, left_sum in candidates:
            if self.min_side <= count <= size - self.min_side:
                numerator = (size * left_sum - count * total) ** 2
                denominator = count * (size - count)
                if numerator * best_denominator > best_numerator * denominator:
                    best = [(count, left_sum)]
                    best_numerator = numerator
                    best_denominator = denominator
        return best


def _to_prefix_sums(structs: list[dict]) -> list[PrefixSum]:
    return [(struct["count"], struct["sum"]) for struct in structs]
