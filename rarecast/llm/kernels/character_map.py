"""Normalize text with a model's character map, such as NFKC, before tokenization.

Scanning left to right, the map replaces the longest matching sequence and copies other characters
unchanged. The model file stores the size of a double-array trie over UTF-8 bytes (Aoe, 1989), the
trie itself, and then the null-terminated replacement strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Trie entry flags, in order: a sequence ends here; the offset is in units of 256; the entry holds
# the position of a replacement instead of a transition.
IS_FINAL = 1 << 8
IS_FAR = 1 << 9
IS_OUTPUT = 1 << 31


def concat_text_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class CharacterMap:
    """A character map backed by a double-array trie.

    The transition from a state on a byte is at index (state XOR byte), provided that entry's
    label equals the byte.
    """

    def __init__(self, compiled_map: bytes):
        trie_size = int.from_bytes(compiled_map[:4], "little")
        entries = np.frombuffer(compiled_map, "<u4", trie_size // 4, offset=4)
        offsets = np.where(entries & IS_FAR, entries >> 10 << 8, entries >> 10)
        self.targets = np.arange(len(entries), dtype=np.uint32) ^ offsets
        self.labels = entries & (IS_OUTPUT | 0xFF)
        self.is_final = entries & IS_FINAL > 0
        self.outputs = entries & IS_OUTPUT - 1
        self.replacements = compiled_map[4 + trie_size :]

    def rewrite(self, texts: pa.LargeStringArray) -> pa.LargeStringArray:
        data, offsets = concat_text_bytes(texts)
        source = data.tobytes()
        normalized = bytearray()
        cursor = 0
        length_deltas = np.zeros(len(data) + 1, np.int32)
        for start, end, output_offset in zip(
            *map(memoryview, self._longest_matches(data, offsets))
        ):
            if start >= cursor:
                replacement = self.replacements[
                    output_offset : self.replacements.index(0, output_offset)
                ]
                normalized += source[cursor:start] + replacement
                length_deltas[end], cursor = len(replacement) - (end - start), end
        normalized += source[cursor:]
        buffers = [
            None,
            pa.py_buffer(offsets + length_deltas.cumsum()[offsets]),
            pa.py_buffer(normalized),
        ]
        return pa.Array.from_buffers(texts.type, len(texts), buffers)

    def _longest_matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and replacement offset of the longest match at each position.

        The trie traversal is vectorized across all start positions.
        """
        can_extend = np.ones(len(data) + 1, bool)
        can_extend[offsets] = False
        lengths = np.zeros(len(data), np.int32)
        output_offsets = np.zeros(len(data), np.int32)
        starts = np.arange(len(data))
        states = np.full(len(data), self.targets[0])
        depth = 0
        while len(starts):
            next_bytes = data[depth:].take(starts)
            transitions = states ^ next_bytes
            depth = depth + 1
            has_transition = self.labels.take(transitions) == next_bytes
            starts = starts[has_transition]
            transitions = transitions[has_transition]
            states = self.targets.take(transitions)
            is_final = self.is_final.take(transitions)
            lengths[starts[is_final]], output_offsets[starts[is_final]] = (
                depth,
                self.outputs[states[is_final]],
            )
            in_bounds = can_extend[depth:].take(starts)
            starts = starts[in_bounds]
            states = states[in_bounds]
        starts = np.flatnonzero(lengths)
        return starts, starts + lengths[starts], output_offsets[starts]
