"""Token counting with a count-only Viterbi search over Aho-Corasick vocabulary matches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rarecast.functions.frames import quoted_col
from rarecast.llm.kernels.viterbi import count_batches
from rarecast.llm.kernels.vocabulary import Vocabulary
from rarecast.llm.piece_models import apply_tokenizer_kernel


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in ``text_col``, excluding BOS and EOS tokens.

    For a unigram model this is the length of the highest-scoring segmentation. A BPE model's scores
    are merge ranks, so the search only allows adjacent tokens that BPE would leave unmerged, and
    the count again matches SentencePiece. No shuffle is needed, and token ids are not materialised.

    Null and empty texts have 0 tokens, and texts are never truncated. Ties between segmentations
    are broken as in SentencePiece. Rows are processed independently, so duplicate rows are
    preserved and empty input returns no rows. Other columns pass through unchanged, including
    nulls, but an existing ``n_tokens`` column is overwritten.
    """
    text = quoted_col(text_col).cast("string")
    return apply_tokenizer_kernel(
        docs, "n_tokens", "bigint", count_batches, vocabulary, text
    )
