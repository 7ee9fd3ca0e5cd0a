"""Parse pieces, scores and normalisation rules from a SentencePiece model file."""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass

SPACE = "▁"
# Model type and piece type enum values used in the model file.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
# Subtracted from the minimum piece score to score an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    pieces: list[str]
    kinds: list[int]
    # Scores of the NORMAL pieces, which represent literal text.
    scores: dict[str, float]
    merging: bool
    byte_fallback: bool
    dummy_prefix: bool
    squeeze_spaces: bool
    # Whether any piece crosses a word boundary into the following space.
    spans_words: bool
    # Precompiled character replacement rules, applied first; empty if the model has none.
    character_map: bytes

    @classmethod
    def parse(cls, model: bytes) -> Vocabulary:
        """Parse a unigram or BPE model, raising ValueError if it uses unsupported features."""
        fields = list(_fields(model))
        entries = [
            dict(_fields(value)) for field_number, value in fields if field_number == 1
        ]
        trainer, normaliser, denormaliser = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (2, 3, 5)
        )
        pieces = [entry[1].decode() for entry in entries]
        kinds = [entry.get(3, NORMAL) for entry in entries]
        unsupported = {
            "a type other than unigram or BPE": trainer.get(3, UNIGRAM)
            not in (UNIGRAM, BPE),
            "no ordinary pieces": NORMAL not in kinds,
            "user-defined or unused pieces": USER_DEFINED in kinds or UNUSED in kinds,
            "rules that rewrite decoded text": bool(denormaliser.get(2)),
            "unescaped spaces": not normaliser.get(5, True),
            "spaces as suffixes": bool(trainer.get(24)),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(
                f"Cannot use a SentencePiece model with {' and '.join(reasons)}"
            )
        scores = {
            piece: struct.unpack("<f", entry.get(2, bytes(4)))[0]
            for piece, kind, entry in zip(pieces, kinds, entries)
            if kind == NORMAL
        }
        return cls(
            pieces,
            kinds,
            scores,
            merging=trainer.get(3) == BPE,
            byte_fallback=bool(trainer.get(35)),
            dummy_prefix=bool(normaliser.get(3, True)),
            squeeze_spaces=bool(normaliser.get(4, True)),
            spans_words=any(SPACE in piece.lstrip(SPACE) for piece in scores),
            character_map=normaliser.get(2, b""),
        )

    def ordinary_pieces(self) -> list[tuple[int, str]]:
        return [
            entry
            for entry, kind in zip(enumerate(self.pieces), self.kinds)
            if kind == NORMAL
        ]

    def scores_by_id(self) -> list[float]:
        """Return scores indexed by piece id, followed by the out-of-vocabulary score."""
        unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        return [
            *(self.scores.get(piece, unknown_score) for piece in self.pieces),
            unknown_score,
        ]

    def may_adjoin(self, first: str, second: str) -> bool:
        """Return whether BPE encodes ``first + second`` as these pieces; ``first`` may be empty.

        A sequence of pieces is a text's BPE encoding if and only if this holds for every adjacent
        pair. The highest-scoring merge is applied first, with ties going to the leftmost.
        """
        symbols = list(first + second)
        get_score = self.scores.get
        merge_scores = [
            get_score(left + right, -math.inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        while merge_scores and (best_score := max(merge_scores)) > -math.inf:
            idx = merge_scores.index(best_score)
            symbols[idx] += symbols.pop(idx + 1)
            del merge_scores[idx]
            if idx:
                merge_scores[idx - 1] = get_score(
                    symbols[idx - 1] + symbols[idx], -math.inf
                )
            if idx < len(merge_scores):
                merge_scores[idx] = get_score(
                    symbols[idx] + symbols[idx + 1], -math.inf
                )
        return symbols == [piece for piece in (first, second) if piece]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value |= (message[offset] & 0x7F) << shift
            offset, shift = offset + 1, shift + 7
            if message[offset - 1] < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += length
            yield field_number, message[offset - length : offset]
