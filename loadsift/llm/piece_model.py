"""Parse a SentencePiece model file and convert it to a Hugging Face `tokenizers` tokenizer."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from loadsift.llm.character_map import CharacterMap

METASPACE = "\N{LOWER ONE EIGHTH BLOCK}"

# Piece type and model type enum values from the SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class SentencePieceModel:
    """The vocabulary and encoding/decoding settings of a model file. A piece's id is its index in `pieces`."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: CharacterMap | None
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> SentencePieceModel:
        """Parse a serialized `ModelProto`. Raises ValueError for models that the backend can't reproduce."""
        fields = list(_iter_protobuf_fields(content))
        piece_entries = (
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == 1
        )
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3, 5)
        )
        model = cls(
            pieces=[
                Piece(entry[1].decode(), entry.get(2, 0.0), entry.get(3, NORMAL))
                for entry in piece_entries
            ],
            algorithm=trainer.get(3, UNIGRAM),
            byte_fallback=bool(trainer.get(35, False)),
            unknown_surface=trainer.get(
                44, " \N{DOUBLE QUESTION MARK} ".encode()
            ).decode(),
            character_map=CharacterMap(normalizer[2]) if normalizer.get(2) else None,
            adds_prefix=bool(normalizer.get(3, True)),
            squeezes_spaces=bool(normalizer.get(4, True)),
        )
        unsupported = {
            "word or character segmentation": model.algorithm not in (UNIGRAM, BPE),
            "user-defined or unused pieces": any(
                piece.kind in (USER_DEFINED, UNUSED) for piece in model.pieces
            ),
            "white space as a suffix": trainer.get(24, False),
            "unescaped white space": not normalizer.get(5, True),
            "denormalization rules": denormalizer.get(2, b""),
        }
        if features := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(
                f"SentencePiece models with {' and '.join(features)} aren't supported"
            )
        return model

    @property
    def keeps_words_apart(self) -> bool:
        """Whether text can be split at a space between two words without changing its tokenization."""
        metaspace_pieces = [
            piece.text for piece in self.pieces if METASPACE in piece.text
        ]
        return (
            self.adds_prefix
            and METASPACE in metaspace_pieces
            and not any(METASPACE in t.lstrip(METASPACE) for t in metaspace_pieces)
        )

    def normalise(self, text: str) -> str:
        """Apply the model's normalization rules, using plain spaces in place of metaspaces."""
        if self.character_map:
            text = self.character_map.apply(text)
        if self.squeezes_spaces:
            text = re.sub("  +", " ", text.lstrip(" ").rstrip(f" {METASPACE}"))
        return (f" {text}" if text and self.adds_prefix else text).replace(
            METASPACE, " "
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that encodes normalized text with metaspaces as SentencePiece ids.

        Special token names in the input are treated as ordinary text.
        """
        unk_id = next(
            piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == UNKNOWN
        )
        tokenizer = Tokenizer(
            self._unigram(unk_id) if self.algorithm == UNIGRAM else self._bpe(unk_id)
        )
        if self.algorithm == UNIGRAM and self.byte_fallback:
            # Split literal byte piece names such as "<0x41>" so that they aren't encoded as that byte.
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
            )
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each piece id."""
        special_surfaces = {UNKNOWN: self.unknown_surface, CONTROL: ""}
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == BYTE
                else special_surfaces.get(kind, text.replace(METASPACE, " ")).encode()
            )
            for text, _, kind in self.pieces
        ]

    def _unigram(self, unk_id: int) -> models.Unigram:
        # Tokenizer input has no spaces, so a space prefix keeps special pieces from matching. Byte pieces must keep
        # their names.
        min_score = min(piece.score for piece in self.pieces)
        vocab = [
            {NORMAL: (text, score), BYTE: (text, min_score)}.get(
                kind, (f" {text}", min_score)
            )
            for text, score, kind in self.pieces
        ]
        return models.Unigram(vocab, unk_id, self.byte_fallback)

    def _bpe(self, unk_id: int) -> models.BPE:
        # The model file stores no merges: two pieces merge if their concatenation is a piece, highest score first.
        # SentencePiece breaks ties left to right, so the merge with the longest left part takes priority.
        scores = {text: score for text, score, kind in self.pieces if kind == NORMAL}
        ranked_merges = sorted(
            (-score, -split_index, text[:split_index], text[split_index:])
            for text, score in scores.items()
            for split_index in range(1, len(text))
            if text[:split_index] in scores and text[split_index:] in scores
        )
        return models.BPE(
            {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)},
            [(left, right) for _, _, left, right in ranked_merges],
            unk_token=self.pieces[unk_id].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield (field number, value) for each field of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        match tag & 7:
            case 0:
                value, offset = _read_varint(message, offset)
            case 2:
                size, offset = _read_varint(message, offset)
                value = message[offset : offset + size]
                offset = offset + size
            case 5:
                value = struct.unpack_from("<f", message, offset)[0]
                offset = offset + 4
            case _:
                raise ValueError("This is not a SentencePiece model")
        yield tag >> 3, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for offset in range(start, len(message)):
        value |= (message[offset] & 0x7F) << 7 * (offset - start)
        if message[offset] < 0x80:
            return value, offset + 1
    raise ValueError("The SentencePiece model is cut off")
