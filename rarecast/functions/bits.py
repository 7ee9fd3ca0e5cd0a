"""Bit packing of binary features, 64 per bigint, to keep rows with many features narrow."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarecast.functions.frames import quoted_col

WORD_BITS = 64


def count_packed_words(bit_count: int) -> int:
    return max(1, math.ceil(bit_count / WORD_BITS))


def pack_bits(indicators: Sequence[tuple[str, object]]) -> Column:
    """Pack one equality flag per (column, value) pair into a bigint array, lowest bit first.

    Each column is looked up once per word, regardless of how many of its values are encoded.
    """
    masks = defaultdict(list)
    for bit_index, (column, value) in enumerate(indicators):
        word_index, bit_offset = divmod(bit_index, WORD_BITS)
        masks[word_index, column] += [
            F.lit(value),
            F.expr(f"shiftleft(1L, {bit_offset})"),
        ]
    words = [F.lit(0).cast("bigint")] * count_packed_words(len(indicators))
    for (word_index, column), entries in masks.items():
        mask = F.try_element_at(F.create_map(*entries), quoted_col(column))
        words[word_index] = words[word_index].bitwiseOR(F.coalesce(mask, F.lit(0)))
    return F.array(*words)


def get_bit(packed_col: str, bit_index: int, dtype: str) -> Column:
    """Extract one bit from ``packed_col`` and cast it to the numeric SQL type ``dtype``.

    Coalescing nulls keeps the generated code for a row of bits small enough for the JVM to compile.
    """
    word_index, bit_offset = divmod(bit_index, WORD_BITS)
    return F.expr(
        f"{dtype}((coalesce(get({packed_col}, {word_index}), 0L) & shiftleft(1L, {bit_offset})) != 0)"
    )
