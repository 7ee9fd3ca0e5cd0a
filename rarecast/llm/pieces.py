"""SentencePiece encoding and decoding, as shortest paths through a weighted transducer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.functions.frames import quoted_col
from rarecast.llm.frames import unique_column_names
from rarecast.llm.kernels.transducer import (
    decode_batches,
    encode_batches,
    round_trip_batches,
)
from rarecast.llm.kernels.vocabulary import Vocabulary
from rarecast.llm.piece_models import apply_tokenizer_kernel


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "piece_ids",
) -> DataFrame:
    """Encode ``text_col`` into SentencePiece token ids in ``ids_col``, without BOS or EOS tokens.

    Null text returns null and empty text returns an empty array. Texts are never truncated, and
    ties between segmentations are broken as in SentencePiece. Rows are encoded independently with
    no shuffle, so duplicate rows are preserved and empty input returns no rows. Other columns pass
    through unchanged, including nulls, but an existing ``ids_col`` is overwritten.
    """
    text = quoted_col(text_col).cast("string")
    return apply_tokenizer_kernel(
        docs, ids_col, "array<int>", encode_batches, vocabulary, text
    )


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "piece_ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Decode the token ids in ``ids_col`` into ``text_col``.

    With byte fallback this inverts :func:`encode`, except that character normalisation and
    whitespace collapsing are not reversed, and the SentencePiece whitespace marker (U+2581) decodes
    to a space. A null array returns null and an empty array returns an empty string. Null and
    out-of-vocabulary ids decode to the unknown piece, and invalid UTF-8 bytes to U+FFFD. Rows and
    other columns are handled as in :func:`encode`.
    """
    return apply_tokenizer_kernel(
        docs, text_col, "string", decode_batches, vocabulary, quoted_col(ids_col)
    )


def encode_and_verify(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add piece_ids, n_pieces and round_trip (whether the ids decode back to the original text).

    Null text round-trips to null. Rows and other columns are handled as in :func:`encode`.
    Encoding and decoding share one Python worker, whereas chaining :func:`encode` and
    :func:`decode` would use two per task.
    """
    (result_col,) = unique_column_names(docs, "_encoded")
    text = quoted_col(text_col).cast("string")
    return_type = "ids array<int>, restored boolean"
    encoded = apply_tokenizer_kernel(
        docs, result_col, return_type, round_trip_batches, vocabulary, text
    )
    ids = F.col(result_col)["ids"]
    round_trip_ok = F.col(result_col)["restored"]
    output_cols = {
        "piece_ids": ids,
        "round_trip": round_trip_ok,
        "n_pieces": F.array_size(ids).cast("long"),
    }
    return encoded.withColumns(output_cols).drop(result_col)
