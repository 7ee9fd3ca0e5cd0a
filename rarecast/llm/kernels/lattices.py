"""Shared helpers for tokenizer lattice search: text segmentation and path constraints.

A batch's distinct segments are concatenated as code points and searched together, one position
at a time. An arc's label is its piece id or, for an out-of-vocabulary character, the vocabulary
size plus its code point.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rarecast.llm.kernels.character_map import CharacterMap, concat_text_bytes
from rarecast.llm.kernels.vocabulary import SPACE, Vocabulary

LABEL_BITS = 22
# Sentinel label that precedes a path's first arc.
NO_PIECE = (1 << LABEL_BITS) - 1
# Adjacency checks on piece pairs are cached in a table of 2**ADJACENCY_CACHE_BITS slots.
ADJACENCY_CACHE_BITS = 22


def preprocess_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Normalise texts using the model's character map, space trimming and dummy prefix settings.

    Nulls become empty strings. A text emptied by the character map alone still gets the prefix.
    """
    texts = normalised = texts.fill_null("").cast(pa.large_string())
    if vocabulary.character_map:
        normalised = CharacterMap(vocabulary.character_map).rewrite(texts)
    if vocabulary.squeeze_spaces:
        texts = normalised = pc.utf8_rtrim(pc.utf8_ltrim(normalised, " "), " " + SPACE)
    if vocabulary.dummy_prefix:
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(normalised, 0, 0, " ")
        )
    return normalised


def stretches(vocabulary: Vocabulary, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments and return them with each text's offsets into the segments.

    A segment is a word with its leading spaces, or a whole text if pieces can span words.
    """
    data, offsets = concat_text_bytes(texts)
    is_split = np.zeros(len(data) + 1, bool)
    if not vocabulary.spans_words:
        is_split[1:-1] = (
            (data[1:] == 32) & (data[:-1] != 32) & (data[:-1] != SPACE.encode()[-1])
        )
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        texts.type, len(splits) - 1, buffers
    ), splits.searchsorted(offsets)


def concat_with_offsets(strings: pa.Array) -> tuple[str, np.ndarray]:
    """Return the concatenated strings and their character offsets in the result."""
    list_array = pa.ListArray.from_arrays([0, len(strings)], strings.cast(pa.string()))
    offsets = np.append(0, pc.utf8_length(strings).to_numpy().cumsum())
    return pc.binary_join(list_array, "")[0].as_py(), offsets


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)


def relax_arcs(
    best: np.ndarray, ends: np.ndarray, scores: np.ndarray, reducer: np.ufunc
) -> np.ndarray:
    """Update ``best`` in place at the arc ends and return the optimal arcs' indices in reverse.

    Assigning in that order resolves ties in favour of the earliest arc. With arcs ordered longest
    piece first, this matches the tokenizer's tie-breaking rule.
    """
    reducer.at(best, ends, scores)
    return np.flatnonzero(scores == best.take(ends))[::-1]


class PathRules:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.first_fallback = len(vocabulary.pieces)
        self.has_piece = np.zeros(0x110000, bool)
        self.has_piece[
            [ord(piece) for piece in vocabulary.scores if len(piece) == 1]
        ] = True
        bigrams = {pair for piece in vocabulary.scores for pair in pairwise(piece)}
        self._inner_pairs = pd.Index(
            [ord(a) << LABEL_BITS | ord(b) for a, b in bigrams], np.int64
        )
        self._verdicts = np.zeros(1 << ADJACENCY_CACHE_BITS, np.int64)

    def depths(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each position's distance from the last boundary shared by all paths.

        Such a boundary also falls between two characters that are not adjacent in any piece, so
        text without spaces still splits into short spans.
        """
        is_boundary = np.ones(len(codes), bool)
        is_boundary[1:] = (
            self._inner_pairs.get_indexer(codes[:-1] << LABEL_BITS | codes[1:]) < 0
        )
        if not self.vocabulary.byte_fallback:
            # A run of unknown characters shares one id.
            is_boundary[1:] &= self.has_piece[codes[:-1]]
        is_boundary[offsets[:-1]] = True
        positions = np.arange(len(codes))
        return positions - np.maximum.accumulate(positions * is_boundary)

    def may_adjoin(
        self, left_labels: np.ndarray, right_labels: np.ndarray
    ) -> np.ndarray:
        """Apply :meth:`Vocabulary.may_adjoin` to label pairs. Unigram models allow every pair."""
        if not self.vocabulary.merging:
            return np.ones(len(left_labels), bool)
        # Each cache entry packs the label pair, an occupied bit and a result bit.
        keys = (left_labels << LABEL_BITS | right_labels) << 2 | 2
        slots = (keys * 0x1E3779B97F4A7C15 >> 64 - ADJACENCY_CACHE_BITS) & (
            1 << ADJACENCY_CACHE_BITS
        ) - 1
        results = self._verdicts.take(slots) ^ keys
        if len(misses := np.flatnonzero(results > 1)):
            unique_pairs, inverse = np.unique(keys[misses] >> 2, return_inverse=True)
            labels = (divmod(pair, 1 << LABEL_BITS) for pair in unique_pairs.tolist())
            allowed = [
                self.vocabulary.may_adjoin(*map(self._text_of, pair)) for pair in labels
            ]
            results[misses] = np.array(allowed)[inverse]
            self._verdicts[slots[misses]] = keys[misses] | results[misses]
        return results == 1

    def _text_of(self, label: int) -> str:
        if label < self.first_fallback:
            return self.vocabulary.pieces[label]
        return "" if label == NO_PIECE else chr(label - self.first_fallback)
