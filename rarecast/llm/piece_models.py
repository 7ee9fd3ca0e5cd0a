"""Helpers for loading a SentencePiece model and applying it to a column."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.llm.frames import use_small_batches
from rarecast.llm.kernels.vocabulary import Vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"

Kernel = Callable[[Vocabulary, Iterator[pa.Array]], Iterator[pa.Array]]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a ``.model`` file, defaulting to ``DEFAULT_MODEL`` in the TOKENIZER_DIR directory.

    The file only needs to exist on the driver.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Name a model file, or set TOKENIZER_DIR to where {DEFAULT_MODEL} is"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return Vocabulary.parse(Path(path).read_bytes())


def apply_tokenizer_kernel(
    df: DataFrame,
    output_col: str,
    return_type: str,
    kernel: Kernel,
    vocabulary: Vocabulary,
    input_expr: Column,
) -> DataFrame:
    """Add ``output_col`` by running ``kernel`` as an Arrow UDF.

    The kernel is initialised once per task and receives only ``input_expr``.
    """

    def piece_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return kernel(vocabulary, batches)

    use_small_batches(df.sparkSession)
    return df.withColumn(output_col, F.arrow_udf(piece_model, return_type)(input_expr))
