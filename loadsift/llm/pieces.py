"""SentencePiece encoding and decoding, with the `tokenizers` library as the backend."""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from loadsift.llm.batches import add_columns, as_strings, to_list_array
from loadsift.llm.piece_model import METASPACE, SentencePieceModel

# Both libraries use about 100 bytes of working memory per character, and are fastest on chunks that fit in the cache.
_WORDS_PER_CHUNK = 128
_CHUNKS_PER_BATCH = 512
_VERIFY_CHUNK_CHARS = 1024
_SPACE_BETWEEN_WORDS = re.compile(r"(?<=\w) (?=\w)")

# Inputs that expose errors in the rebuilt tokenizer's normaliser, metaspace handling or byte fallback.
_PARITY_CHECK_TEXTS = [
    "",
    "The quick brown fox jumps over 12,345 lazy dogs.",
    "  two  spaces,\ta tab\nand a line break ",
    "x" + " " * 37 + "y",
    "Grüße, l'été, ﬁn, привет, 你好, 🦜",
    "<s> </s> <unk>",
]


class SentencePieceCodec:
    """Batch encoder and decoder, validated against the SentencePiece library on construction."""

    def __init__(self, content: bytes):
        model = SentencePieceModel.parse(content)
        self._original = SentencePieceProcessor(model_proto=content)
        self._normalise = model.normalise
        self._tokenizer = model.tokenizer()
        self._may_cut = model.keeps_words_apart
        self._surfaces = pa.array(
            [*model.surfaces(), model.unknown_surface.encode()], pa.binary()
        )
        self._squeezes_spaces = model.squeezes_spaces
        strips_prefix = model.adds_prefix or model.squeezes_spaces
        self._has_prefix = [
            strips_prefix and piece.text.startswith(METASPACE) for piece in model.pieces
        ] + [False]
        self._opens_with_space = np.array(
            [piece.text.startswith(METASPACE) for piece in model.pieces]
        )
        self._ends_with_space = np.array(
            [piece.text.endswith(METASPACE) for piece in model.pieces]
        )
        if not all(
            map(self.has_parity, _PARITY_CHECK_TEXTS, self.encode(_PARITY_CHECK_TEXTS))
        ):
            raise ValueError(
                "The rebuilt tokenizer doesn't reproduce this SentencePiece model"
            )

    @classmethod
    def load(cls, path: str | Path) -> SentencePieceCodec:
        """Load a codec from a `.model` file. It is serialized with the job, so executors don't need the file."""
        return cls(Path(path).read_bytes())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token ids of each text, encoding each distinct word in the batch only once."""
        words, first_word_indices = self._words(
            [self._normalise(text).encode() for text in texts]
        )
        dict_encoded = words.dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[first_word_indices]
        )[1:]

    def decode(self, sequences: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. Null lists are treated as empty, and invalid ids as the unknown piece."""
        ids, unknown_id = (
            sequences.flatten().fill_null(-1).to_numpy(),
            len(self._surfaces) - 1,
        )
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        offsets = np.cumsum(
            [0, *pc.list_value_length(sequences).fill_null(0).to_pylist()],
            dtype=np.int32,
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        ).to_pylist()
        # SentencePiece emits U+FFFD for each byte of an invalid UTF-8 sequence; Python's handler emits one per sequence.
        codecs.register_error(
            "replace_bytewise",
            lambda error: ("\N{REPLACEMENT CHARACTER}", error.start + 1),
        )
        return [
            text[self._prefix_length(ids[start:stop]) :].decode(
                errors="replace_bytewise"
            )
            for text, start, stop in zip(joined, offsets, offsets[1:])
        ]

    def has_parity(self, text: str, ids: np.ndarray) -> bool:
        """Return whether the SentencePiece library encodes the full text to exactly these ids."""
        expected = [
            self._original.encode(chunk, return_type="numpy")
            for chunk in self._cut(text)
        ]
        return np.array_equal(np.concatenate(expected), ids)

    def _words(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return all words with their leading spaces, and the index of each text's first word.

        If pieces can span words, each text is treated as a single word.
        """
        content = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_space = np.frombuffer(content, np.uint8) == ord(" ")
        offsets = self._word_edges(is_space, is_space, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
        )
        return words, np.searchsorted(offsets, text_offsets[:-1])

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Return each word's ids. Words are chunked for the backend's threads, as one call per word is far slower."""
        # End the chunk after a text's trailing spaces, or they would merge with the next word's leading spaces.
        is_chunk_end = np.array(pc.ends_with(words, " "), bool)
        is_chunk_end[:: -_WORDS_PER_CHUNK if self._may_cut else -1] = True
        grouped = pa.LargeListArray.from_arrays(
            np.append(0, np.flatnonzero(is_chunk_end) + 1), words
        )
        chunks = pc.binary_join(grouped, pa.scalar("", words.type)).to_pylist()
        encoded = [
            np.array(encoding.ids, np.int32)
            for batch in batched(
                (chunk.replace(" ", METASPACE) for chunk in chunks), _CHUNKS_PER_BATCH
            )
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        ids = np.concatenate([np.empty(0, np.int32), *encoded])
        chunk_offsets = np.cumsum([0, *map(len, encoded)])
        offsets = self._word_edges(
            self._opens_with_space[ids], self._ends_with_space[ids], chunk_offsets
        )
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _word_edges(
        self,
        starts_with_space: np.ndarray,
        ends_with_space: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return the word boundaries in a byte or piece sequence: `offsets` plus the start of each run of spaces."""
        is_boundary = np.zeros(len(starts_with_space) + 1, bool)
        if self._may_cut:
            is_boundary[1:-1] = starts_with_space[1:] & ~ends_with_space[:-1]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _prefix_length(self, ids: np.ndarray) -> int:
        """Count the leading spaces to strip: the dummy prefix, or all of them if the model collapses whitespace."""
        spaces = 0
        for token_id in ids:
            spaces += self._has_prefix[token_id]
            if len(self._surfaces[token_id].as_py()) > self._has_prefix[token_id] or (
                spaces and not self._squeezes_spaces
            ):
                break
        return spaces

    def _cut(self, text: str) -> Iterator[str]:
        start = 0
        while self._may_cut and (
            space := _SPACE_BETWEEN_WORDS.search(text, start + _VERIFY_CHUNK_CHARS)
        ):
            yield text[start : space.start()]
            start = space.end()
        yield text[start:]


def encode_pieces(
    documents: DataFrame,
    codec: SentencePieceCodec,
    *,
    text_column: str = "text",
    threads: int = 2,
    verify: bool = True,
) -> DataFrame:
    """Tokenize each text without truncation, adding `token_ids`, `n_tokens` and two validation columns.

    `round_trip` is true if the ids decode back to the text. `parity` is true if the SentencePiece library produces
    the same ids. The parity check takes a third of the runtime; `verify=False` skips it and leaves `parity` null.
    A Python worker's thread count is fixed by the value of `threads` the first time it encodes.

    Null and empty texts get no ids. Duplicate rows get identical results, and existing output columns are overwritten.
    """

    def encode_batch(texts: pa.Array) -> Iterable:
        os.environ.update(RAYON_NUM_THREADS=str(threads), TOKENIZERS_PARALLELISM="true")
        texts = as_strings(texts)
        ids = codec.encode(texts)
        sequences = to_list_array(ids)
        round_trips = [
            text == decoded for text, decoded in zip(texts, codec.decode(sequences))
        ]
        parity_flags = (
            list(map(codec.has_parity, texts, ids)) if verify else [None] * len(texts)
        )
        return sequences, list(map(len, ids)), round_trips, parity_flags

    schema = "token_ids array<int>, n_tokens long, round_trip boolean, parity boolean"
    return add_columns(documents, [text_column], schema, encode_batch)


def decode_pieces(
    sequences: DataFrame, codec: SentencePieceCodec, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a `text` column, overwriting it if present.

    A null or empty list decodes to an empty string, and control pieces are dropped. Null or out-of-range ids
    decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    return add_columns(
        sequences, [ids_column], "text string", lambda ids: [codec.decode(ids)]
    )
