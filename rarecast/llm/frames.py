"""Column naming and join helpers for intermediate tables, using only the DataFrame API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.functions.frames import column_names
from rarecast.operators.skew import MAX_HOT_GROUPS, MAX_SALTS
from rarecast.session import broadcast_bytes, rows_per_task, checkpoint_to_parquet

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# If a stage has more groups than this, each task processes several groups sequentially.
MAX_TASKS = 200_000


def unique_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    return column_names(base_names, reserved=df.columns)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MiB, unless the session already sets a limit.

    Spark's default suits narrow rows. A batch of text grows tenfold in memory during processing.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, str(4 << 20))


def fits_broadcast(df: DataFrame, row_bytes: Column | int) -> bool:
    total_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return total_bytes <= broadcast_bytes(df.sparkSession)


def left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, row_id: Column, small: bool
) -> DataFrame:
    """Left-join a lookup table with one row per ``join_key``, handling key skew in ``df``.

    ``small`` is the result of :func:`fits_broadcast`. A small lookup is broadcast; a larger one
    uses a salted sort-merge join.
    """
    if small:
        return df.join(F.broadcast(lookup_df), join_key, "left")
    salted_df, replicated_df, salt_col = salt_join_keys(df, lookup_df, join_key, row_id)
    return salted_df.join(
        replicated_df.hint("merge"), [join_key, salt_col], "left"
    ).drop(salt_col)


def salt_join_keys(
    df: DataFrame, lookup_df: DataFrame, join_key: str, row_id: Column
) -> tuple[DataFrame, DataFrame, str]:
    """Add a salt column to both sides of a join, and return both sides and the column name.

    Rows with a hot key are salted by the hash of ``row_id``, and the matching lookup rows are
    replicated once per salt value.
    """
    tasks_col, salt_col = unique_column_names(df, "_tasks", "_salt")
    num_tasks = F.least(
        F.ceil(F.count("*") / rows_per_task(df.sparkSession)), F.lit(MAX_SALTS)
    )
    task_counts_df = (
        df.groupBy(join_key)
        .agg(num_tasks.alias(tasks_col))
        .filter(F.col(tasks_col) > 1)
    )
    hot_keys_df = F.broadcast(
        checkpoint_to_parquet(
            task_counts_df.orderBy(F.desc(tasks_col)).limit(MAX_HOT_GROUPS), "hot-keys"
        )
    )
    num_salts = F.coalesce(tasks_col, F.lit(1))
    row_hash = F.xxhash64(row_id)
    # Null keys never match, so their rows can go to any partition.
    row_salt = F.when(F.col(join_key).isNull(), row_hash).otherwise(
        F.pmod(row_hash, num_salts)
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_df = (
        df.join(hot_keys_df, join_key, "left")
        .withColumn(salt_col, row_salt)
        .drop(tasks_col)
    )
    return (
        salted_df,
        lookup_df.join(hot_keys_df, join_key, "left")
        .withColumn(salt_col, exploded_salts)
        .drop(tasks_col),
        salt_col,
    )
