"""SentencePiece encoding and decoding with a cascade of weighted finite-state transducers.

After the model's character map is applied, the normaliser rewrites spaces. The lexicon is a trie
that reads characters and emits a piece id, or a character's bytes, on each arc back to its root.
For BPE models, a final acceptor restricts which pieces may be adjacent. Weights are negated scores
in the tropical semiring (min, +).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rarecast.llm.kernels import lattices
from rarecast.llm.kernels.lattices import LABEL_BITS, NO_PIECE, PathRules
from rarecast.llm.kernels.vocabulary import BYTE, CONTROL, SPACE, UNKNOWN, Vocabulary

SEGMENTS_PER_BATCH = 20_000
UNKNOWN_TEXT = " ⁇ "
# Normaliser states. A space transitions to AFTER_SPACE, and any other character to IN_TEXT.
IN_TEXT, AFTER_SPACE = range(2)


class Normaliser:
    """Transducer that replaces spaces with space markers, optionally collapsing repeated spaces."""

    def __init__(self, vocabulary: Vocabulary):
        # Number of space markers to emit, indexed by [state, is_space].
        self.marks = np.array([[0, 1], [0, not vocabulary.squeeze_spaces]])

    def transduce(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised code points and the segment offsets into them."""
        text, offsets = lattices.concat_with_offsets(segments)
        code_points = lattices.to_code_points(text)
        is_space = code_points == ord(" ")
        states = np.where(np.roll(is_space, 1), AFTER_SPACE, IN_TEXT)
        states[offsets[:-1]] = IN_TEXT
        out_offsets = np.append(
            0, (self.marks.take(2 * states + is_space) + ~is_space).cumsum()
        )
        output = np.full(out_offsets[-1], ord(SPACE))
        output[out_offsets[1:][~is_space] - 1] = code_points[~is_space]
        return output, out_offsets[offsets]


class Lexicon:
    """Trie of vocabulary pieces. State 0 is the root, and ``arcs[i]`` leads to state i + 1."""

    def __init__(self, vocabulary: Vocabulary):
        arcs, final_states = {}, {}
        for piece_id, piece in vocabulary.ordinary_pieces():
            state = 0
            for character in piece:
                state = arcs.setdefault(
                    state << LABEL_BITS | ord(character), len(arcs) + 1
                )
            final_states[state] = piece_id
        self.arcs = pd.Index(list(arcs))
        self.outputs = np.full(len(arcs) + 1, NO_PIECE)
        self.outputs[list(final_states)] = list(final_states.values())
        self.weights = -np.array(vocabulary.scores_by_id())

    def read(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, code point) pair, or 0 if no arc matches."""
        return self.arcs.get_indexer(states << LABEL_BITS | code_points) + 1


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.rules = PathRules(vocabulary)
        self.normaliser = Normaliser(vocabulary)
        self.lexicon = Lexicon(vocabulary)
        byte_values = range(256 * vocabulary.byte_fallback)
        self.byte_ids = np.array(
            [vocabulary.pieces.index(f"<0x{byte:02X}>") for byte in byte_values]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids.

        All paths share one state at a segment boundary, so each segment's shortest path can be
        computed independently and the results concatenated.
        """
        preprocessed = lattices.preprocess_texts(self.vocabulary, texts)
        segments, offsets = lattices.stretches(self.vocabulary, preprocessed)
        dict_array = segments.dictionary_encode()
        paths = [
            self._transduce(dict_array.dictionary[start : start + SEGMENTS_PER_BATCH])
            for start in range(0, len(dict_array.dictionary), SEGMENTS_PER_BATCH)
        ]
        ids = (
            pa.chunked_array(paths, pa.list_(pa.int32()))
            .combine_chunks()
            .take(dict_array.indices)
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(offsets), ids.values, mask=texts.is_null()
        )

    def _transduce(self, segments: pa.Array) -> pa.Array:
        code_points, offsets = self.normaliser.transduce(segments)
        ends, labels = self._shortest_paths(
            code_points, self.rules.depths(code_points, offsets)
        )
        offsets = ends.searchsorted(offsets)
        is_unknown = labels >= self.rules.first_fallback
        sizes = np.ones(len(labels), np.int32)
        if self.vocabulary.byte_fallback:
            utf8_bytes = [
                chr(code).encode() for code in code_points[ends[is_unknown]].tolist()
            ]
            sizes[is_unknown] = list(map(len, utf8_bytes))
            fallback_ids = self.byte_ids[list(b"".join(utf8_bytes))]
        else:
            sizes[is_unknown & np.roll(is_unknown, 1)] = 0
            sizes[offsets[:-1]], fallback_ids = 1, self.vocabulary.kinds.index(UNKNOWN)
        ids = labels.astype(np.int32).repeat(sizes)
        ids[is_unknown.repeat(sizes)] = fallback_ids
        return pa.ListArray.from_arrays(
            np.append(0, sizes.cumsum())[offsets].astype(np.int32), ids
        )

    def _shortest_paths(self, code_points: np.ndarray, depths: np.ndarray) -> tuple:
        """Return the end position and label of every arc on the shortest paths.

        The input is composed with the lexicon on the fly, one character at a time. Each active path
        tracks its input position, its lexicon state, and the end position of its previous piece.
        """
        has_next = np.append(depths[1:] > 0, False)
        # Entry i is for the paths that end at position i; entry -1 is for the empty path.
        min_costs = np.append(np.full(len(code_points), np.inf), 0)
        last_labels = np.full(len(min_costs), NO_PIECE)
        backpointers = np.full(len(min_costs), -1)
        frontier = positions = np.flatnonzero(depths == 0)
        states = np.zeros_like(positions)
        prev_ends = np.full_like(positions, -1)
        while len(frontier):
            input_codes = code_points.take(positions)
            needs_fallback = (states == 0) & ~self.rules.has_piece.take(input_codes)
            states = self.lexicon.read(states, input_codes)
            labels = self.lexicon.outputs.take(states)
            labels[needs_fallback] = (
                self.rules.first_fallback + input_codes[needs_fallback]
            )

            arcs = np.flatnonzero(labels != NO_PIECE)
            arcs = arcs[
                self.rules.may_adjoin(
                    last_labels.take(prev_ends.take(arcs)), labels.take(arcs)
                )
            ]
            ends = positions.take(arcs)
            labels = labels.take(arcs)
            origins = prev_ends.take(arcs)
            costs = min_costs.take(origins) + self.lexicon.weights.take(
                labels, mode="clip"
            )
            best_idx = lattices.relax_arcs(min_costs, ends, costs, np.minimum)
            last_labels[ends[best_idx]], backpointers[ends[best_idx]] = (
                labels[best_idx],
                origins[best_idx],
            )

            active = np.flatnonzero((states > 0) & has_next.take(positions))
            frontier = frontier[has_next.take(frontier)]
            states = np.append(states.take(active), np.zeros_like(frontier))
            prev_ends = np.append(prev_ends.take(active), frontier)
            positions = np.append(positions.take(active), frontier) + 1
            frontier = frontier + 1

        on_path = np.zeros(len(code_points), bool)
        ends = np.flatnonzero(~has_next)
        while len(ends):
            on_path[ends], ends = True, backpointers.take(ends)
            ends = ends[ends >= 0]
        return np.flatnonzero(on_path), last_labels[:-1][on_path]


class Decoder:
    """Decode ids to bytes and then to text. The inverted cascade has one path per input."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.unknown = vocabulary.kinds.index(UNKNOWN)
        self.surfaces = pa.array(
            map(_piece_to_bytes, vocabulary.pieces, vocabulary.kinds), pa.binary()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        offsets = np.cumsum(
            [0, *id_lists.value_lengths().fill_null(0).to_pylist()], dtype=np.int32
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.surfaces.take(ids)), b""
        )
        texts = [
            _decode_utf8(raw[_count_added_spaces(self.vocabulary, ids[start:end]) :])
            for raw, start, end in zip(joined.to_pylist(), offsets, offsets[1:])
        ]
        return pc.if_else(id_lists.is_null(), None, pa.array(texts, pa.string()))


def encode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    return map(Encoder(vocabulary).encode, batches)


def decode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    return map(Decoder(vocabulary).decode, batches)


def round_trip_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Yield each text's ids and whether they decode back to the original text."""
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)
    for texts in batches:
        ids = encoder.encode(texts)
        restored = pc.equal(decoder.decode(ids), texts).fill_null(texts.is_null())
        yield pa.StructArray.from_arrays([ids, restored], ["ids", "restored"])


def _piece_to_bytes(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return (
        {UNKNOWN: UNKNOWN_TEXT, CONTROL: ""}
        .get(kind, piece.replace(SPACE, " "))
        .encode()
    )


def _count_added_spaces(vocabulary: Vocabulary, ids: np.ndarray) -> int:
    """Count the leading spaces that the normaliser added or would have stripped."""
    num_spaces = 0
    for piece_id in ids if vocabulary.dummy_prefix or vocabulary.squeeze_spaces else ():
        if vocabulary.kinds[piece_id] != CONTROL:
            piece = vocabulary.pieces[piece_id]
            num_spaces += piece.startswith(SPACE)
            if piece != SPACE or not vocabulary.squeeze_spaces:
                break
    return num_spaces


def _decode_utf8(raw: bytes) -> str:
    """Decode UTF-8, substituting one replacement character for each invalid byte."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", raw.decode(errors="surrogateescape"))
