"""Count SentencePiece tokens with the Viterbi algorithm, without materialising them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rarecast.llm.kernels import lattices
from rarecast.llm.kernels.lattices import NO_PIECE, PathRules
from rarecast.llm.kernels.vocabulary import SPACE, Vocabulary

SEGMENTS_PER_BATCH = 20_000
# The smallest code points that require one, two, three and four bytes in UTF-8.
UTF8_LENGTH_BOUNDARIES = (0, 0x80, 0x800, 0x10000)


class PieceCounter:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.rules = PathRules(vocabulary)
        self.matcher = ahocorasick.Automaton()
        for piece_id, piece in vocabulary.ordinary_pieces():
            self.matcher.add_word(piece, piece_id)
        self.matcher.make_automaton()
        self.scores = np.array(vocabulary.scores_by_id())
        self.lengths = np.array([*map(len, vocabulary.pieces), 1])

    def count(self, texts: pa.Array) -> pa.Array:
        texts = lattices.preprocess_texts(self.vocabulary, texts)
        if self.vocabulary.squeeze_spaces:
            texts = pc.replace_substring_regex(texts, "  +", " ")
        segments, offsets = lattices.stretches(self.vocabulary, texts)
        dict_array = segments.dictionary_encode()
        counts = np.zeros(len(dict_array.dictionary), np.int64)
        for start in range(0, len(counts), SEGMENTS_PER_BATCH):
            batch_slice = slice(start, start + SEGMENTS_PER_BATCH)
            counts[batch_slice] = self._viterbi(dict_array.dictionary[batch_slice])
        cumulative_counts = np.append(
            0, counts.take(dict_array.indices.to_numpy()).cumsum()
        )
        return pa.array(np.diff(cumulative_counts[offsets]))

    def _matches(
        self, text: str, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and label of every match, longest first at each position."""
        matches = np.fromiter(chain.from_iterable(self.matcher.iter(text)), np.int64)
        unknown_positions = np.flatnonzero(~self.rules.has_piece.take(code_points))
        fallback_labels = self.rules.first_fallback + code_points[unknown_positions]
        return np.append(matches[::2], unknown_positions), np.append(
            matches[1::2], fallback_labels
        )

    def _viterbi(self, segments: pa.Array) -> np.ndarray:
        """Return the piece count of each segment's best path.

        The forward pass tracks each prefix's best score and count, so no backpointers are needed.
        """
        text, offsets = lattices.concat_with_offsets(segments)
        text = text.replace(" ", SPACE)
        code_points = lattices.to_code_points(text)
        depths = self.rules.depths(code_points, offsets)
        all_ends, all_labels = self._matches(text, code_points)
        steps = depths.astype(np.min_scalar_type(depths.max())).take(all_ends)

        # Entry i is for the prefix that ends at position i; entry -1 is for the empty prefix.
        best_scores = np.append(np.full(len(code_points), -np.inf), 0)
        counts = np.zeros(len(code_points) + 1, int)
        last_labels = np.full(len(best_scores), NO_PIECE)
        matches_by_step = np.split(
            steps.argsort(kind="stable"), np.bincount(steps).cumsum()[:-1]
        )
        for depth, matches in enumerate(matches_by_step):
            ends = all_ends.take(matches)
            labels = all_labels.take(matches)
            lengths = self.lengths.take(labels, mode="clip")
            prev_ends = np.where(lengths > depth, -1, ends - lengths)
            scores = best_scores.take(prev_ends) + self.scores.take(labels, mode="clip")
            is_valid = (lengths <= depth + 1) & self.rules.may_adjoin(
                last_labels.take(prev_ends), labels
            )
            best_idx = lattices.relax_arcs(
                best_scores, ends, np.where(is_valid, scores, -np.inf), np.maximum
            )
            ends = ends.take(best_idx)
            labels = labels.take(best_idx)
            prev_ends = prev_ends.take(best_idx)
            counts[ends] = counts.take(prev_ends) + self._ids(
                last_labels.take(prev_ends), labels
            )
            last_labels[ends] = labels
        return np.add.reduceat(counts[:-1] * (np.roll(depths, -1) == 0), offsets[:-1])

    def _ids(self, prev_labels: np.ndarray, labels: np.ndarray) -> np.ndarray | int:
        """Return the number of ids emitted for each label.

        A known piece emits one id. Unknown characters emit one per UTF-8 byte with byte fallback,
        and otherwise one per consecutive run.
        """
        unknown_codes = labels - self.rules.first_fallback
        if unknown_codes.max() < 0:
            return 1
        if self.vocabulary.byte_fallback:
            return np.searchsorted(
                UTF8_LENGTH_BOUNDARIES, unknown_codes.clip(0), side="right"
            )
        return (
            (unknown_codes < 0)
            | (prev_labels < self.rules.first_fallback)
            | (prev_labels == NO_PIECE)
        )


def count_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    return map(PieceCounter(vocabulary).count, batches)
