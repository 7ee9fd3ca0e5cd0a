"""Column expressions for text. A word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimiser inlines a plain column expression wherever it is used, even inside higher-order
    array functions, which would make the cost quadratic in the text length.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def split_words(text: Column) -> Column:
    """Split text into an ordered array of words. Null text returns an empty array."""
    normalised = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE[1:]:
        normalised = F.replace(normalised, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(normalised, " "), "")


def split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def strip_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_word(text: Column) -> Column:
    return text.rlike(r"[^\x20\x09-\x0D]")


def in_fold(key: Column, fold: int, num_folds: int) -> Column:
    """Check whether the key string's CRC-32 modulo ``num_folds`` is ``fold``; false if null."""
    return (F.crc32(key.cast("string")) % num_folds).eqNullSafe(fold)


def seeded_uniform(key: Column, seed: int) -> Column:
    """Hash the key and seed to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(1 << 53)
