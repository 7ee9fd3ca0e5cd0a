"""Categorical encoding: a 0/1 code for gender, and one-hot indicators for other text columns."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.functions.frames import (
    bounded_collect,
    column_names,
    filter_existing_columns,
    quoted_col,
)
from rarecast.settings import GENDER, Settings

log = logging.getLogger(__name__)


def unpivot_levels(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format: ``id_cols``, column_name and level_value."""
    string_df = df.select(
        *id_cols, *[quoted_col(name).cast("string").alias(name) for name in columns]
    )
    return string_df.unpivot(
        list(id_cols), list(map(quoted_col, columns)), "column_name", "level_value"
    )


def fit_levels(
    df: DataFrame, columns: Sequence[str], max_levels: int
) -> dict[str, set[str | None]]:
    """Collect each column's distinct values. The total is limited because they become columns."""
    levels = {name: set() for name in columns}
    if columns:
        error_hint = (
            "category values to encode; drop free-text columns or raise max_levels"
        )
        for name, value in bounded_collect(
            unpivot_levels(df, columns).distinct(), max_levels, error_hint
        ):
            levels[name].add(value)
    return levels


def gender_code(gender: Column, codes: Sequence[str]) -> Column:
    """Return the index of ``gender`` in ``codes``, or null if it is not found."""
    matches = [F.when(gender == value, code) for code, value in enumerate(codes)]
    return F.coalesce(*matches, F.lit(None).cast("int"))


@dataclass(frozen=True)
class Indicator:
    """A one-hot column, named ``stored_as``, that is 1 where ``column`` equals ``value``."""

    column: str
    value: str
    stored_as: str

    @property
    def name(self) -> str:
        return f"{self.column}_{self.value}"


@dataclass(frozen=True)
class Encoding:
    """A fitted categorical encoding that can be applied unchanged to new data.

    ``gender_codes`` is empty when gender is one-hot encoded. ``baselines`` holds each column's
    first level, which has no indicator and encodes to all zeros, as do null and unseen values.
    """

    gender_codes: tuple[str, ...]
    baselines: Mapping[str, str | None]
    indicators: tuple[Indicator, ...]

    @classmethod
    def fit(cls, df: DataFrame, settings: Settings) -> Encoding:
        columns = filter_existing_columns(df, settings.text_columns, "Encoding")
        levels = fit_levels(df, columns, settings.max_levels)
        codes = settings.gender_codes if GENDER in levels else ()
        if codes and not levels[GENDER] <= set(codes):
            log.warning(
                "Genders other than %s occur, so gender is encoded as a category", codes
            )
            codes = ()
        if codes:
            del levels[GENDER]
        return cls.of_levels(levels, codes, df.columns)

    @classmethod
    def of_levels(
        cls,
        levels: Mapping[str, set],
        gender_codes: Sequence[str],
        reserved_names: Iterable[str],
    ) -> Encoding:
        baselines, pairs = {}, []
        for column, values in levels.items():
            baselines[column], *encoded_levels = sorted(values - {None}) or [None]
            pairs += [(column, value) for value in encoded_levels]
        names = column_names(
            (f"{column}_{value}" for column, value in pairs), reserved_names
        )
        indicators = tuple(Indicator(*pair, name) for pair, name in zip(pairs, names))
        return cls(tuple(gender_codes), baselines, indicators)

    @classmethod
    def from_dict(cls, data: Mapping) -> Encoding:
        indicators = tuple(Indicator(**fields) for fields in data["indicators"])
        return cls(tuple(data["gender_codes"]), data["baselines"], indicators)

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode gender in place, and replace categorical columns with indicators appended at the end."""
        if self.gender_codes:
            df = df.withColumn(GENDER, gender_code(F.col(GENDER), self.gender_codes))
        return df.select(
            *[quoted_col(name) for name in df.columns if name not in self.baselines],
            *[
                quoted_col(i.column).eqNullSafe(i.value).cast("int").alias(i.stored_as)
                for i in self.indicators
            ],
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Restore text columns that re-encode to the same values; nulls decode to the baseline."""
        decoded_cols = {
            column: F.coalesce(self._value_of(column), F.lit(baseline))
            for column, baseline in self.baselines.items()
        }
        if self.gender_codes:
            decoded_cols[GENDER] = F.get(F.lit(list(self.gender_codes)), F.col(GENDER))
        return encoded_df.withColumns(decoded_cols).drop(
            *[quoted_col(i.stored_as) for i in self.indicators]
        )

    def ones(self) -> Column:
        """Return the names of the indicators set to 1 in an encoded row, in code-point order."""
        empty_array = F.array().cast("array<string>")
        name_arrays = []
        for _, indicators in groupby(
            sorted(self.indicators, key=lambda i: i.name), lambda i: i.column
        ):
            matches = [
                F.when(quoted_col(i.stored_as) == 1, F.lit([i.name]))
                for i in indicators
            ]
            name_arrays.append(F.coalesce(*matches, empty_array))
        return F.concat(empty_array, *name_arrays)

    def _value_of(self, column: str) -> Column:
        indicators = [i for i in self.indicators if i.column == column]
        matches = [F.when(quoted_col(i.stored_as) == 1, i.value) for i in indicators]
        return F.coalesce(*matches, F.lit(None).cast("string"))


@dataclass(frozen=True)
class EncodedDataset:
    """An encoded DataFrame and the encoding that produced it."""

    rows: DataFrame
    encoding: Encoding


def encode(df: DataFrame, settings: Settings) -> EncodedDataset:
    encoding = Encoding.fit(df, settings)
    return EncodedDataset(encoding.encode(df), encoding)
