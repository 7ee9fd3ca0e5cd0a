"""Column validation, reshaping, and size-checked transfer of small tables to and from Spark."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def column_names(raw_names: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Return case-insensitively unique column names, with line breaks replaced by spaces.

    'Yes' and 'yes' are different values, but columns named after them collide in Spark and
    most other tools. The later name gets a suffix: ``ever_married_yes~2``.
    """

    def fold_case(name: str) -> str:
        return name.upper().casefold()

    names = []
    seen = {fold_case(name) for name in reserved}
    for name in raw_names:
        base = candidate = re.sub(r"[\r\n]", " ", name)
        suffix = 1
        while fold_case(candidate) in seen:
            suffix += 1
            candidate = f"{base}~{suffix}"
        seen.add(fold_case(candidate))
        names.append(candidate)
    return names


def require_columns(df: DataFrame, *names: str) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"Required columns are absent: {', '.join(missing)}")


def filter_existing_columns(
    df: DataFrame, names: Iterable[str], step: str
) -> tuple[str, ...]:
    """Return the ``names`` present in ``df``, warning that ``step`` skips each missing column."""
    existing = []
    for name in names:
        if name in df.columns:
            existing.append(name)
        else:
            log.warning("%s skips the absent column %r", step, name)
    return tuple(existing)


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator expression with one row per record. Values are columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def bounded_collect(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver. Raise rather than truncate if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}")
    return rows


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to keep Python workers out of its plan."""
    schema = StructType.fromDDL(ddl)
    rows = [dict(zip(schema.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def has_few_splits(df: DataFrame) -> bool:
    """Return whether ``df`` has so few partitions that at least half the cores would be idle."""
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores for expensive per-row work. Only small inputs are shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism, key) if has_few_splits(df) else df
