"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.session import broadcast_bytes, rows_per_task

# Any group outside the largest 20,000 holds less than 1/20,000 of all rows.
MAX_HOT_GROUPS = 20_000
MAX_SALTS = 8192
HOT_ROWS, SALT = "_hot_rows", "_salt"


@dataclass(frozen=True)
class HotGroups:
    """Groups too large for one task, as a broadcast table of keys and row counts (``HOT_ROWS``)."""

    table: DataFrame
    total_rows: int


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> HotGroups | None:
    """Count rows per group with map-side aggregation and return the hot groups, if any."""
    spark = df.sparkSession
    hot_counts = (
        df.groupBy(*keys)
        .agg(F.count("*").alias(HOT_ROWS))
        .filter(F.col(HOT_ROWS) > rows_per_task(spark))
        .orderBy(F.desc(HOT_ROWS), *keys)
        .limit(MAX_HOT_GROUPS)
        .toArrow()
    )
    if not hot_counts.num_rows:
        return None
    return HotGroups(
        F.broadcast(spark.createDataFrame(hot_counts)),
        sum(hot_counts[HOT_ROWS].to_pylist()),
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    row_bytes: Column | int = 64,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row per key and may grow with the data.

    The lookup size is estimated as the sum of ``row_bytes``. A small lookup is broadcast. A large
    one uses a sort-merge join, salting hot keys and replicating their lookup rows once per salt.
    """
    spark = df.sparkSession
    join_keys = list(join_keys)
    lookup_bytes = lookup_df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    if lookup_bytes <= broadcast_bytes(spark):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    hot_groups = find_hot_groups(df, join_keys)
    if hot_groups is None:
        return df.join(lookup_df.hint("merge"), join_keys, how)

    num_tasks = F.least(
        F.ceil(F.col(HOT_ROWS) / rows_per_task(spark)), F.lit(MAX_SALTS)
    )
    num_salts = F.when(F.col(HOT_ROWS).isNotNull(), num_tasks).otherwise(1)
    # The input partition ID spreads duplicate rows across salts and is stable across task retries.
    salt = (
        F.pmod(F.xxhash64(*df.columns), num_salts) + F.spark_partition_id()
    ) % num_salts
    salted_df = df.join(hot_groups.table, join_keys, "left").select(
        *df.columns, salt.alias(SALT)
    )
    replicated_lookup_df = lookup_df.join(hot_groups.table, join_keys, "left").select(
        *lookup_df.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias(SALT)
    )
    return salted_df.join(
        replicated_lookup_df.hint("merge"), [*join_keys, SALT], how
    ).drop(SALT)
