"""Parse a SentencePiece model file and rebuild its tokenizer from components of the tokenizers library."""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from itertools import pairwise
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, pre_tokenizers

from reportsync.errors import InvalidConfiguration
from reportsync.llm.character_map import CharacterMap
from reportsync.llm.segments import (
    BLANK_CHARS,
    LETTERS,
    PUNCTUATION,
    SEPARATORS,
    SegmentBoundaries,
)

SPACE_MARKER = "▁"

# Field numbers and enum values of SentencePiece's model protobuf.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2
Kind = IntEnum(
    "Kind", ["NORMAL", "UNKNOWN", "CONTROL", "USER_DEFINED", "UNUSED", "BYTE"]
)

_VARINT = 0
_FIXED64 = 1
_DELIMITED = 2
_FIXED32 = 5


class Piece(NamedTuple):
    text: str
    score: float
    kind: Kind


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding settings of a model file. A piece's index in ``pieces`` is its id."""

    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        pieces = []
        specs = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, value in _iter_protobuf_fields(serialized):
            if field_number == _PIECES:
                piece = dict(_iter_protobuf_fields(value))
                (score,) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
                pieces.append(
                    Piece(
                        piece[_TEXT].decode(),
                        score,
                        Kind(piece.get(_KIND, Kind.NORMAL)),
                    )
                )
            elif field_number in specs:
                specs[field_number].update(_iter_protobuf_fields(value))
        trainer = specs[_TRAINER]
        normalizer = specs[_NORMALIZER]
        algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
        if (
            algorithm not in (_UNIGRAM, _BPE)
            or trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, 1)
        ):
            raise InvalidConfiguration(
                "only unigram and BPE models that mark the start of a word are supported"
            )
        return cls(
            pieces,
            is_unigram=algorithm == _UNIGRAM,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, 1)),
        )

    @property
    def unknown_id(self) -> int:
        return next(
            piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == Kind.UNKNOWN
        )

    def normalizer(self) -> Callable[[str], str]:
        """Build a function for the steps that need the whole text: character map, space collapsing, dummy prefix."""
        apply_character_map = (
            CharacterMap(self.character_map) if self.character_map else str
        )

        def normalize(text: str) -> str:
            if not text:
                return text
            text = apply_character_map(text)
            if self.squeeze_spaces and not (
                text := re.sub(" {2,}", " ", text)
                .lstrip(" ")
                .rstrip(f" {SPACE_MARKER}")
            ):
                return text
            return f" {text}" if self.dummy_prefix else text

        return normalize

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that expects normalized text with the dummy prefix and strips the prefix on decoding."""
        tokenizer = Tokenizer(self._unigram() if self.is_unigram else self._bpe())
        steps = [
            pre_tokenizers.Metaspace(SPACE_MARKER, prepend_scheme="never", split=False)
        ]
        if self.is_unigram and self.byte_fallback:
            # Split literal byte piece names such as <0x41>, which the unigram model would otherwise encode as that byte.
            steps.append(
                pre_tokenizers.Split(
                    Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
                )
            )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
        user_defined_tokens = [
            piece.text for piece in self.pieces if piece.kind == Kind.USER_DEFINED
        ]
        tokenizer.add_tokens(
            [AddedToken(text, normalized=False) for text in user_defined_tokens]
        )
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.ByteFallback(),
                decoders.Fuse(),
                decoders.Replace(
                    self._names()[self.unknown_id],
                    self.unknown_surface.replace(" ", SPACE_MARKER),
                ),
                decoders.Replace(Regex(r" <\d+>"), ""),
                decoders.Metaspace(SPACE_MARKER, prepend_scheme="never"),
                decoders.Strip(" ", left=int(self.dummy_prefix)),
            ]
        )
        return tokenizer

    def boundaries(self) -> SegmentBoundaries:
        """Return the split points that no piece spans, nor (without byte fallback) any run of unknown characters."""
        piece_texts = {piece.text.replace(SPACE_MARKER, " ") for piece in self.pieces}
        bigrams = {bigram for text in piece_texts for bigram in pairwise(text)}
        unknown_chars = (
            set() if self.byte_fallback else set(SEPARATORS + PUNCTUATION) - piece_texts
        )
        after_visible = (
            set(SEPARATORS)
            - unknown_chars
            - {second for first, second in bigrams if first not in BLANK_CHARS}
        )
        after_letter = (
            set(PUNCTUATION)
            - unknown_chars
            - {second for first, second in bigrams if first in LETTERS}
        )
        return SegmentBoundaries(
            "".join(sorted(after_visible)), "".join(sorted(after_letter))
        )

    def _names(self) -> list[str]:
        """Return the token string for each piece.

        Control and unknown pieces must never match input, so they get placeholders containing a space. Spaces in
        the input have already been replaced by the space marker.
        """
        reserved_kinds = (Kind.UNKNOWN, Kind.CONTROL)
        return [
            f" <{piece_id}>" if piece.kind in reserved_kinds else piece.text
            for piece_id, piece in enumerate(self.pieces)
        ]

    def _unigram(self) -> models.Unigram:
        vocab = [
            (name, piece.score)
            for name, piece in zip(self._names(), self.pieces, strict=True)
        ]
        return models.Unigram(vocab, self.unknown_id, self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build a BPE model with a merge for every pair of pieces that forms another piece, highest score first.

        SentencePiece breaks ties leftmost first, so merges with a longer left piece take priority.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == Kind.NORMAL
        }
        splits = (
            (text[:index], text[index:])
            for text in scores
            for index in range(1, len(text))
        )
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda merge: (-scores["".join(merge)], -len(merge[0])))
        names = self._names()
        vocab = {name: piece_id for piece_id, name in enumerate(names)}
        unk_token = names[self.unknown_id]
        return models.BPE(
            vocab,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def without_normalizer(serialized: bytes) -> bytes:
    """Disable the model's normalization, for pre-normalized text. Appended protobuf fields override earlier ones."""
    cleared_fields = [
        (_CHARACTER_MAP, _DELIMITED),
        (_DUMMY_PREFIX, _VARINT),
        (_SQUEEZE_SPACES, _VARINT),
    ]
    normalizer_spec = b"".join(
        bytes([field_number << 3 | wire_type, 0])
        for field_number, wire_type in cleared_fields
    )
    return (
        serialized
        + bytes([_NORMALIZER << 3 | _DELIMITED, len(normalizer_spec)])
        + normalizer_spec
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            length = {_FIXED32: 4, _FIXED64: 8}.get(wire_type)
            if wire_type == _DELIMITED:
                length, offset = _read_varint(message, offset)
            if length is None or offset + length > len(message):
                raise InvalidConfiguration("not a SentencePiece model file")
            value = message[offset : offset + length]
            offset = offset + length
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, offset + index + 1
    raise InvalidConfiguration("not a SentencePiece model file")
