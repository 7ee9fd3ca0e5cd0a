"""Hashed character n-gram features and one-vs-one linear support vector machines."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FEATURE_BITS = 12
# One feature per n-gram hash bucket, plus a constant bias feature.
NUM_FEATURES = (1 << FEATURE_BITS) + 1
MAX_NGRAM_LENGTH = 4
BYTES_AT_ONCE = 1 << 18
# Translation table that maps every ASCII byte except lower-case letters to a space.
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).islower() else 32 for byte in range(256)
)


def features(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return each text's square-root byte n-gram frequencies (unit L2 norm) plus a bias feature."""
    rows = np.zeros((len(texts), NUM_FEATURES), np.float32)
    for row, text in zip(rows, pc.utf8_lower(texts.fill_null("")).cast(pa.binary())):
        text_bytes = np.frombuffer(
            b" " + text.as_py().translate(LETTERS_ONLY) + b"   ", np.uint8
        )
        starts = range(0, len(text_bytes) - MAX_NGRAM_LENGTH + 1, BYTES_AT_ONCE)
        counts = sum(
            _count_ngrams(text_bytes[i : i + BYTES_AT_ONCE + MAX_NGRAM_LENGTH - 1])
            for i in starts
        )
        row[:-1] = np.sqrt(counts / max(counts.sum(), 1))
    rows[:, -1] = 0.1
    return rows


def _count_ngrams(text_bytes: np.ndarray) -> np.ndarray:
    """Count non-blank hashed n-grams at each offset with at least MAX_NGRAM_LENGTH bytes left."""
    num_starts = len(text_bytes) - MAX_NGRAM_LENGTH + 1
    # Spaces map to 0, so all-space n-grams hash to bucket 0.
    codes = (text_bytes ^ 32).astype(np.uint32)
    ngrams = np.zeros(num_starts, np.uint32)
    buckets = []
    for offset in range(MAX_NGRAM_LENGTH):
        ngrams = ngrams << 8 | codes[offset : offset + num_starts]
        buckets.append(
            ngrams * np.uint32(0x9E3779B1 + 0x10204082 * offset) >> (32 - FEATURE_BITS)
        )
    counts = np.bincount(np.concatenate(buckets), minlength=NUM_FEATURES - 1)
    counts[0] = 0
    return counts


def fit_svm(rows: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Fit a class-balanced linear SVM by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(rows.shape[1], rows.dtype)
    duals = [0.0] * len(rows)
    class_sizes = np.where(labels > 0, np.sum(labels > 0), np.sum(labels < 0))
    max_duals = (cost * len(rows) / (2 * class_sizes)).tolist()
    sq_norms = np.einsum("ij,ij->i", rows, rows)
    labels = labels.tolist()
    sq_norms = sq_norms.tolist()
    rng = np.random.default_rng(0)
    for _ in range(200):
        max_change = 0.0
        for i in rng.permutation(len(rows)).tolist():
            residual = 1 - labels[i] * float(rows[i] @ weights)
            delta = (
                min(max(duals[i] + residual / sq_norms[i], 0.0), max_duals[i])
                - duals[i]
            )
            if delta:
                duals[i] += delta
                weights += delta * labels[i] * rows[i]
                max_change = max(max_change, abs(delta) * sq_norms[i])
        if max_change < 0.01:
            break
    return weights


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One SVM per pair of classes in ``names``; a positive margin votes for the first class."""

    names: list[str]
    pairs: np.ndarray
    weights: np.ndarray

    def decide(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class and a confidence that rises with its minimum margin.

        The class with the most votes wins. Ties go to the largest minimum margin, then to the
        earliest entry in ``names``.
        """
        votes = np.zeros((len(self.names), len(rows)))
        min_margins = np.full_like(votes, np.inf)
        for (first, second), margin in zip(
            self.pairs, self.weights @ rows.T.astype(np.float64)
        ):
            for class_idx, class_margin in ((first, margin), (second, -margin)):
                votes[class_idx] += class_margin > 0
                np.minimum(
                    min_margins[class_idx], class_margin, out=min_margins[class_idx]
                )
        confidence = 0.5 + 0.5 * np.tanh(2 * min_margins)
        predicted = (votes + confidence / 2).argmax(axis=0)
        return (
            np.array(self.names, object)[predicted],
            confidence[predicted, np.arange(len(rows))],
        )


def predict(
    family_model: OneVsOneClassifier,
    language_models: dict[str, OneVsOneClassifier],
    texts: pa.Array,
) -> pa.StructArray:
    """Predict each text's language family, then its language within that family."""
    languages = np.empty(len(texts), object)
    scores = np.empty(len(texts))
    for start in range(0, len(texts), 256):
        rows = features(texts[start : start + 256])
        families, family_scores = family_model.decide(rows)
        for family in set(families):
            row_idx = np.flatnonzero(families == family)
            languages[start + row_idx], lang_scores = language_models[family].decide(
                rows[row_idx]
            )
            scores[start + row_idx] = family_scores[row_idx] * lang_scores
    return pa.StructArray.from_arrays(
        [pa.array(languages, pa.string()), scores], ["lang", "score"]
    )
