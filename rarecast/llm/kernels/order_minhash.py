"""Order MinHash text sketches and exact verification of near-duplicate candidates.

The sketch follows Marçais, DeBlasio, Pandey and Kingsford (2019). The alignment follows Ukkonen
(1985).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# Maximum number of array elements held in memory per step.
MAX_CELLS_PER_STEP = 1 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Tolerance so that rounding does not reject a ratio exactly at the threshold.
EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection."""

    shingle_words: int = 5
    similarity: float = 0.8
    signatures: int = 32
    shingles_per_signature: int = 2
    seed: int = 42

    def __post_init__(self):
        sizes = self.shingle_words, self.signatures, self.shingles_per_signature
        if min(sizes) < 1 or not 0 < self.similarity <= 1:
            raise ValueError("Sizes must be positive, and the similarity in (0, 1]")


def hash_words(text: str) -> np.ndarray:
    words = text.lower().encode().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle together with its occurrence index, preserving text order.

    A text with fewer than ``width`` words is treated as a single shingle.
    """
    num_shingles = max(len(words) - width + 1, 1)
    shingles = np.zeros(num_shingles, np.uint64)
    for offset in range(min(width, len(words))):
        shingles = shingles * HASH_MULTIPLIER + words[offset : offset + num_shingles]
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] == sorted_shingles[:-1]).any():
        occurrence_idx = np.arange(num_shingles) - sorted_shingles.searchsorted(
            sorted_shingles
        )
        shingles[shingles.argsort(kind="stable")] += occurrence_idx.astype(np.uint64)
    return _mix_hash(shingles)


def shingle_lists(config: SimilarityConfig, texts: pa.Array) -> pa.Array:
    word_hashes = (hash_words(text.as_py()) for text in texts)
    shingles = [
        hash_shingles(words, config.shingle_words).view(np.int64)
        for words in word_hashes
    ]
    return pa.array(shingles, pa.list_(pa.int64()))


def sketch_batches(
    config: SimilarityConfig, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Compute each text's word count and one signature per random shingle permutation."""
    permutations = np.random.default_rng(config.seed).integers(
        1 << 63, size=(config.signatures, 1)
    )
    permutations = permutations.astype(np.uint64) * np.uint64(2) + np.uint64(1)
    for texts in batches:
        word_counts = np.zeros(len(texts), np.int64)
        signatures = np.zeros((len(texts), config.signatures), np.uint64)
        for row, text in enumerate(texts):
            words = hash_words(text.as_py() or "")
            shingles = hash_shingles(words, config.shingle_words)
            word_counts[row] = len(words)
            signatures[row] = _compute_signatures(
                shingles, permutations, config.shingles_per_signature
            )
        flat_signatures = _mix_hash(signatures + permutations.T).view(np.int64).ravel()
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * config.signatures
        columns = [
            pa.array(word_counts),
            pa.ListArray.from_arrays(offsets, flat_signatures),
        ]
        yield pa.StructArray.from_arrays(columns, ["n_words", "signatures"])


def _compute_signatures(
    shingles: np.ndarray, permutations: np.ndarray, k: int
) -> np.ndarray:
    """Select the bottom ``k`` shingles under each permutation and hash them in text order."""
    positions = np.zeros((len(permutations), min(k, len(shingles))), np.intp)
    chunk_size = max(MAX_CELLS_PER_STEP // len(shingles), 1)
    for start in range(0, len(permutations), chunk_size):
        ranks = permutations[start : start + chunk_size] * shingles
        for column in positions[start : start + chunk_size].T:
            column[:] = ranks.argmin(axis=1)
            ranks[np.arange(len(ranks)), column] = np.iinfo(np.uint64).max
    signatures = np.zeros(len(permutations), np.uint64)
    for selected in shingles[np.sort(positions, axis=1)].T:
        signatures = signatures * HASH_MULTIPLIER + selected
    return signatures


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ (values >> np.uint64(31))) * HASH_MULTIPLIER
    return values ^ (values >> np.uint64(31))


def within_edit_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> bool:
    """Check whether the Levenshtein distance is at most ``max_edits``, using banded alignment.

    ``frontier`` holds the furthest position in ``left`` reached on each diagonal. Each additional
    edit widens the band by one diagonal on both sides, so similar texts exit early.
    """
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > max_edits:
        return False
    unreachable = -(len(left) + len(right) + max_edits + 2)
    frontier = np.full(2 * max_edits + 3, unreachable)
    centre = max_edits + 1
    frontier[centre] = -1
    for edits in range(max_edits + 1):
        # Prune diagonals that cannot reach the target with the remaining edits.
        low = max(-edits, target_diagonal - (max_edits - edits), -len(left))
        high = min(edits, target_diagonal + (max_edits - edits), len(right))
        diagonals = np.arange(low, high + 1)
        band = frontier[centre + low - 1 : centre + high + 2]
        ends = np.minimum(len(left), len(right) - diagonals)
        rows = np.minimum(
            np.maximum(np.maximum(band[1:-1], band[2:]) + 1, band[:-2]), ends
        )
        band[1:-1] = _extend_diagonals(left, right, rows, diagonals, ends)
        if frontier[centre + target_diagonal] == len(left):
            return True
    return False


def _extend_diagonals(
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    diagonals: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Extend each diagonal while the words match, using a growing lookahead window."""
    active, lookahead = np.flatnonzero(rows < ends), 2
    while len(active):
        left_idx = rows[active, None] + np.arange(lookahead)
        right_idx = left_idx + diagonals[active, None]
        matches = left.take(left_idx, mode="clip") == right.take(right_idx, mode="clip")
        matches &= left_idx < ends[active, None]
        all_match = matches.all(axis=1)
        rows[active] += np.where(all_match, lookahead, matches.argmin(axis=1))
        active = active[all_match]
        lookahead = max(min(16 * lookahead, MAX_CELLS_PER_STEP // (len(active) + 1)), 2)
    return rows


def merge_duplicate_classes(config: SimilarityConfig, block: pa.Table) -> pa.Table:
    """Merge the equivalence classes in a block that are linked by near-duplicate texts.

    The block has the columns label (current class), probes and text. Each probe text is compared
    with all texts outside its class. Returns one edge (node, smaller) per merged label.
    """
    labels, classes = np.unique(block["label"].to_numpy(), return_inverse=True)
    original_classes = classes.copy()
    if len(labels) > 1:
        words = [hash_words(text.as_py()) for text in block["text"]]
        shingles = [hash_shingles(hashes, config.shingle_words) for hashes in words]
        sizes = np.array([len(hashes) for hashes in shingles])
        starts = np.cumsum(sizes) - sizes
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(shingles), return_inverse=True
        )
        for row in np.flatnonzero(block["probes"].to_numpy()):
            if not classes.any():
                break
            in_probe = np.zeros(len(unique_shingles), bool)
            in_probe[shingle_ids[starts[row] : starts[row] + sizes[row]]] = True
            overlap = np.add.reduceat(in_probe[shingle_ids], starts, dtype=np.int64)
            passes_jaccard = overlap + EPSILON >= config.similarity * (
                sizes + sizes[row] - overlap
            )
            for candidate in np.flatnonzero(passes_jaccard & (classes != classes[row])):
                low, high = sorted(classes[[row, candidate]])
                max_length = max(len(words[row]), len(words[candidate]))
                max_edits = int((1 - config.similarity) * max_length + EPSILON)
                if low != high and within_edit_distance(
                    words[row], words[candidate], max_edits
                ):
                    classes[classes == high] = low
    new_labels = labels.copy()
    new_labels[original_classes] = labels[classes]
    changed = new_labels != labels
    return pa.table({"node": labels[changed], "smaller": new_labels[changed]})
