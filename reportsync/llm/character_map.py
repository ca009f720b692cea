"""SentencePiece character normalisation, reimplemented from the precompiled rules in a model file.

The tokenizers library has a similar normaliser, but it applies the rules one grapheme at a time. SentencePiece uses
the longest matching rule, which gives different results for combining marks, Hangul jamo and half-width kana.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np

# Bit layout of a unit in a Darts double-array trie.
_IS_VALUE = 1 << 31
_LABEL = 0xFF
_HAS_LEAF = 1 << 8
_LONG_OFFSET = 1 << 9
_OFFSET_SHIFT = 10
_NONZERO_BYTES = np.arange(1, 256)


class CharacterMap:
    """Normalises text by applying the longest matching replacement rule, from left to right."""

    def __init__(self, charsmap: bytes):
        self._rules = dict(_rules(charsmap))
        self._longest = max(map(len, self._rules), default=1)
        self._singles = {
            ord(source): target
            for source, target in self._rules.items()
            if len(source) == 1
        }
        continuation_chars = re.escape(
            "".join(sorted({char for source in self._rules for char in source[1:]}))
        )
        self._cluster = re.compile(
            f"(.[{continuation_chars}]+)" if continuation_chars else "(?!)", re.DOTALL
        )

    def __call__(self, text: str) -> str:
        """Normalise text. Multi-character rules only match within a cluster, so the rest uses a table lookup."""
        parts = self._cluster.split(text)
        parts[::2] = (segment.translate(self._singles) for segment in parts[::2])
        parts[1::2] = (
            "".join(self._longest_matches(cluster)) for cluster in parts[1::2]
        )
        return "".join(parts)

    def _longest_matches(self, text: str) -> Iterator[str]:
        start = 0
        while start < len(text):
            ends = range(min(len(text), start + self._longest), start, -1)
            source = next(
                (text[start:end] for end in ends if text[start:end] in self._rules),
                text[start],
            )
            yield self._rules.get(source, source)
            start += len(source)


def _rules(charsmap: bytes) -> Iterator[tuple[str, str]]:
    """Decode a precompiled character map into (source, target) rules.

    The binary layout is the trie size, the trie of source strings, then the null-terminated target strings.
    """
    trie_size = int.from_bytes(charsmap[:4], "little")
    units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4)
    targets = charsmap[4 + trie_size :]

    def get_child_base(index: int) -> int:
        unit = int(units[index])
        return index ^ (unit >> _OFFSET_SHIFT << (8 if unit & _LONG_OFFSET else 0))

    @cache
    def get_edges(node: int) -> list[tuple[bytes, int, str | None]]:
        labels = _NONZERO_BYTES[
            units[node ^ _NONZERO_BYTES] & (_IS_VALUE | _LABEL) == _NONZERO_BYTES
        ].tolist()
        return [
            (bytes([label]), get_child_base(node ^ label), get_target(node ^ label))
            for label in labels
        ]

    def get_target(index: int) -> str | None:
        if not units[index] & _HAS_LEAF:
            return None
        start = int(units[get_child_base(index)]) & ~_IS_VALUE
        return targets[start : targets.index(0, start)].decode()

    stack = [(b"", get_child_base(0))]
    while stack:
        prefix, node = stack.pop()
        for label, child, target in get_edges(node):
            if target is not None:
                yield (prefix + label).decode(), target
            stack.append((prefix + label, child))
