"""b-bit MinHash (Li and König, 2010) over word shingles, with exact Jaccard verification of its estimates.

Texts are split on ASCII whitespace, and only A to Z are lowercased. A text's shingle set contains every sequence of
`shingle_words` consecutive words. A text with fewer words forms a single shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from loadsift.llm.batches import as_bytes, to_list_array

SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary, bands array<long>"

# Acceptable probability that two sets exactly at the threshold share no LSH band; it drops sharply above the threshold.
_LSH_FALSE_NEGATIVE_RATE = 1e-5
# Pairs whose estimate is up to this many standard errors below the threshold are still verified.
_STANDARD_ERRORS = 5
_SHINGLE_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 4096


class MinHasher:
    """Sketch and compare texts at a Jaccard `threshold`, keeping `bits` bits of each of `permutations` min-hashes."""

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        permutations: int = 256,
        bits: int = 2,
        seed: int = 0,
    ):
        if (
            not 0 < threshold <= 1
            or shingle_words < 1
            or permutations < 64
            or permutations % 64
            or not 1 <= bits <= 16
        ):
            raise ValueError(
                "Give a threshold up to 1, a multiple of 64 permutations, 1 to 16 bits and a word or more"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.shingle_words = shingle_words
        self.permutations = permutations
        self.bits = bits
        valid_band_rows = (
            r
            for r in range(1, 33)
            if (1 - threshold**r) ** (permutations // r) <= _LSH_FALSE_NEGATIVE_RATE
        )
        self.band_rows = max(valid_band_rows, default=1)
        self._factors = (
            np.random.default_rng(seed).integers(
                2**32, size=(permutations, 1), dtype=np.uint32
            )
            | 1
        )

        collision_prob = 2.0**-bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        standard_error = math.sqrt(match_prob * (1 - match_prob) / permutations) / (
            1 - collision_prob
        )
        self.least_estimate = threshold - _STANDARD_ERRORS * standard_error

    def sketch(self, texts: pa.Array) -> Iterable:
        """Compute the `SKETCH_SCHEMA` columns: each shingle set's size, digest, packed signature and LSH band keys.

        Shingles are identified by 64-bit hashes here. An empty set has a null digest.
        """
        shingle_sets = [self._shingle_hashes(text) for text in as_bytes(texts)]
        min_hashes = np.stack([self._minima(shingles) for shingles in shingle_sets])
        # Pack one bit plane per retained bit. The low bits of a product are poorly mixed, so XOR in the high bits.
        bit_planes = (min_hashes ^ min_hashes >> 16)[:, None, :] >> np.arange(
            self.bits, dtype=np.uint32
        )[:, None] & 1
        signatures = np.packbits(bit_planes.astype(bool), axis=2)

        band_count = self.permutations // self.band_rows
        bands = _mix64(np.arange(1, band_count + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            bands = _mix64(
                bands + min_hashes[:, row * band_count : (row + 1) * band_count]
            )
        digests = [
            xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ]
        return (
            list(map(len, shingle_sets)),
            digests,
            [signature.tobytes() for signature in signatures],
            to_list_array(bands.view(np.int64)),
        )

    def estimates(
        self, signatures: list[bytes], rows: slice, columns: slice
    ) -> np.ndarray:
        """Estimate pairwise Jaccard similarity from signatures, correcting for random b-bit collisions."""
        packed_words = (
            np.frombuffer(b"".join(signatures), np.uint64)
            .reshape(len(signatures), self.bits, -1)
            .T.copy()
        )
        mismatch_counts = sum(
            np.bitwise_count(
                np.bitwise_or.reduce(
                    bit_planes[:, rows, None] ^ bit_planes[:, None, columns]
                )
            ).astype(np.int32)
            for bit_planes in packed_words
        )
        return 1 - mismatch_counts / (self.permutations * (1 - 2.0**-self.bits))

    def may_be_similar(
        self, signatures: list[bytes], rows: slice, columns: slice
    ) -> np.ndarray:
        """Return a mask of candidate pairs, whose estimate is above the threshold or within the error margin."""
        return self.estimates(signatures, rows, columns) >= self.least_estimate

    def are_similar(
        self, texts: list[bytes], rows: slice, columns: slice
    ) -> np.ndarray:
        """Return a mask of pairs whose exact (unhashed) Jaccard similarity meets the threshold. Texts must have words."""
        text_indices, shingle_ids = self._numbered_shingles(texts)
        set_sizes = np.bincount(text_indices, minlength=len(texts))
        # The incidence matrix only needs columns for shingles in two or more texts; A @ A.T gives intersection sizes.
        is_shared = np.bincount(shingle_ids) > 1
        text_indices = text_indices[is_shared[shingle_ids]]
        column_indices = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
        intersection = np.zeros(
            (len(set_sizes[rows]), len(set_sizes[columns])), np.int64
        )
        for start in range(0, is_shared.sum(), _COLUMN_BATCH_SIZE):
            batch = slice(
                *np.searchsorted(column_indices, [start, start + _COLUMN_BATCH_SIZE])
            )
            incidence = np.zeros(
                (len(texts), column_indices[batch][-1] + 1 - start), np.float32
            )
            incidence[text_indices[batch], column_indices[batch] - start] = 1
            intersection += (incidence[rows] @ incidence[columns].T).astype(np.int64)
        union = set_sizes[rows, None] + set_sizes[None, columns] - intersection
        return (
            self.threshold.denominator * intersection
            >= self.threshold.numerator * union
        )

    def _words(self, text: bytes) -> list[bytes]:
        """Split a text into lowercase words, padding a non-empty result with empty words to one full shingle."""
        words = text.lower().split()
        return words and words + [b""] * (self.shingle_words - len(words))

    def _shingle_hashes(self, text: bytes) -> np.ndarray:
        word_hashes = np.fromiter(map(xxh3_64_intdigest, self._words(text)), np.uint64)
        if not len(word_hashes):
            return word_hashes
        shingle_count = len(word_hashes) - self.shingle_words + 1
        hashes = word_hashes[:shingle_count]
        for offset in range(1, self.shingle_words):
            hashes = (
                hashes * np.uint64(0x9E3779B97F4A7C15)
                + word_hashes[offset : offset + shingle_count]
            )
        hashes = np.sort(hashes)
        return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]

    def _minima(self, shingles: np.ndarray) -> np.ndarray:
        values = (_mix64(shingles) >> 32).astype(np.uint32) | 1
        min_hashes = np.full(self.permutations, 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                (self._factors * values[start : start + _SHINGLE_BATCH_SIZE]).min(
                    axis=1
                ),
                out=min_hashes,
            )
        return min_hashes

    def _numbered_shingles(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, shingle id) pairs as two arrays, sorted by shingle id."""
        words = pa.array(
            map(self._words, texts), pa.list_(pa.binary()), size=len(texts)
        )
        text_indices = words.value_parent_indices().to_numpy()
        ids = words.flatten().dictionary_encode().indices
        windows = sliding_window_view(ids.to_numpy(), self.shingle_words)
        in_same_text = (
            text_indices[: len(windows)] == text_indices[self.shingle_words - 1 :]
        )
        keys = np.ascontiguousarray(windows[in_same_text])
        shingles = pa.Array.from_buffers(
            pa.binary(keys[0].nbytes), len(keys), [None, pa.py_buffer(keys)]
        )
        ids = shingles.dictionary_encode().indices.to_numpy().astype(np.int64)
        pairs = np.sort(ids * len(texts) + text_indices[: len(windows)][in_same_text])
        ids, text_indices = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(texts))
        return text_indices, ids


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on every input bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
