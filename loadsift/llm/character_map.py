"""Text normalization using a SentencePiece model's rules, such as NFKC or case folding.

The `tokenizers` library can also load these rules, but it applies the shortest match in a grapheme and drops the rest,
so an uppercase letter followed by a combining accent loses the accent. This module uses the longest match, as
SentencePiece does.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np

_BYTES = np.arange(1, 256)


class CharacterMap:
    """Rules parsed from a precompiled charsmap: the trie size, a double-array trie over UTF-8, and the replacements."""

    def __init__(self, content: bytes):
        trie_size = int.from_bytes(content[:4], "little")
        units = np.frombuffer(content, "<u4", trie_size // 4, 4).astype(np.int64)
        replacements = content[4 + trie_size :]
        # Unit layout: bits 0-7 hold the byte label, bit 8 marks the end of a rule, higher bits encode the child offset.
        labels = units & 0x800000FF
        children = np.arange(len(units)) ^ (units >> 10 << (units >> 9 & 1) * 8)

        self._steps: dict[int, dict[int, int]] = {}
        self._results: dict[int, bytes] = {}
        stack = [0]
        while stack:
            node = stack.pop()
            child_labels = _BYTES[labels[children[node] ^ _BYTES] == _BYTES]
            self._steps[node] = dict(
                zip(child_labels.tolist(), (children[node] ^ child_labels).tolist())
            )
            stack += [
                child
                for child in self._steps[node].values()
                if child not in self._steps
            ]
            if units[node] >> 8 & 1:
                start = units[children[node]] & 0x7FFFFFFF
                self._results[node] = replacements[start : replacements.index(0, start)]

        suffix_pattern = _byte_class_pattern(
            {byte for node, edges in self._steps.items() if node for byte in edges}
        )
        single_byte_pattern = _byte_class_pattern(
            byte for byte, node in self._steps[0].items() if node in self._results
        )
        self._changeable = re.compile(
            b".%b+|%b" % (suffix_pattern, single_byte_pattern), re.DOTALL
        )

    def apply(self, text: str) -> str:
        """Normalize `text`. Only spans that could match a rule are scanned byte by byte."""
        return self._changeable.sub(
            lambda match: self._rewrite(match[0]), text.encode()
        ).decode()

    def _rewrite(self, span: bytes) -> bytes:
        normalized, start = bytearray(), 0
        while start < len(span):
            node = 0
            stop = start + 1
            replacement = span[start : start + 1]
            for pos in range(start, len(span)):
                if (node := self._steps[node].get(span[pos])) is None:
                    break
                if node in self._results:
                    stop, replacement = pos + 1, self._results[node]
            normalized += replacement
            start = stop
        return bytes(normalized)


def _byte_class_pattern(values: Iterable[int]) -> bytes:
    escaped = re.escape(bytes(sorted(values)))
    return b"[%b]" % escaped if escaped else rb"[^\s\S]"
