"""Running sums and row numbers within groups of any size.

A window function processes a whole group in one task. To handle skew, hot groups are split into
consecutive slices of their sort order. Running sums are computed per slice, then offset by the
totals of preceding slices. Groups that fit one task form a single slice. Keys must not be null.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rarecast.operators.skew import HOT_ROWS, find_hot_groups
from rarecast.session import checkpoint, rows_per_task

SLICE_COLUMN = "slice_no"
MAX_SLICES = 16_384
SAMPLE_ROWS_PER_SLICE = 200


@dataclass(frozen=True)
class SlicedFrame:
    """A DataFrame whose ``slice_no`` is non-decreasing in ``position`` within each ``keys`` group."""

    rows: DataFrame
    keys: Sequence[str]
    position: Column
    has_hot_groups: bool

    @property
    def within_slice(self) -> WindowSpec:
        partition_cols = (
            [*self.keys, SLICE_COLUMN] if self.has_hot_groups else self.keys
        )
        return Window.partitionBy(*partition_cols).orderBy(self.position)

    @property
    def across_slices(self) -> WindowSpec:
        """Window for a table with one row per slice (at most ``MAX_SLICES`` rows per group)."""
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)

    def with_rows(self, rows: DataFrame) -> SlicedFrame:
        """Reuse this slicing for ``rows``, which must be a projection or filter of this frame."""
        return replace(self, rows=rows)


def with_bucket(
    rows: DataFrame, value: Column, boundaries: Sequence[float], output_col: str
) -> DataFrame:
    """Add a bucket index: the number of ``boundaries`` <= ``value``, found by binary search."""
    if not boundaries:
        return rows.withColumn(output_col, F.lit(0))
    input_col = f"{output_col}_of"
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=input_col,
        outputCol=output_col,
    )
    # Adding zero normalises -0.0 to 0.0; the binary search would otherwise order it below 0.0.
    bucketed_df = bucketizer.transform(rows.withColumn(input_col, value + 0.0))
    return bucketed_df.withColumn(output_col, F.col(output_col).cast("int")).drop(
        input_col
    )


def _slice_count(rows: DataFrame, total_rows: int) -> int:
    return min(math.ceil(total_rows / rows_per_task(rows.sparkSession)), MAX_SLICES)


def single_slice_per_group(
    rows: DataFrame, keys: Sequence[str], position: Column
) -> SlicedFrame:
    """Assign every row to slice 0. Use when the data is known to have no hot groups."""
    return SlicedFrame(rows.withColumn(SLICE_COLUMN, F.lit(0)), keys, position, False)


def slice_by_value(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    sized_by: DataFrame | None = None,
) -> SlicedFrame:
    """Slice hot groups at sampled quantiles of a finite numeric ``position``. Adds no shuffle.

    The sample only balances the slices; results do not depend on it. When ``rows`` is an
    aggregate, its input can be passed as ``sized_by`` for a cheaper scan.
    """
    sizing_df = rows if sized_by is None else sized_by
    hot_groups = find_hot_groups(sizing_df, keys)
    if hot_groups is None:
        return single_slice_per_group(rows, keys, position)

    num_slices = _slice_count(rows, hot_groups.total_rows)
    fraction = min(1.0, SAMPLE_ROWS_PER_SLICE * num_slices / hot_groups.total_rows)
    sample_df = sizing_df.sample(fraction, seed=0).join(
        hot_groups.table, list(keys), "left_semi"
    )
    sorted_sample = np.sort(
        sample_df.select(position.cast("double")).toArrow().column(0).to_numpy()
    )
    boundaries = np.unique(
        sorted_sample[np.arange(1, num_slices) * len(sorted_sample) // num_slices]
    ).tolist()
    bucketed_df = with_bucket(
        rows.join(hot_groups.table, list(keys), "left"),
        position,
        boundaries,
        SLICE_COLUMN,
    )
    slice_no = F.when(F.col(HOT_ROWS).isNotNull(), F.col(SLICE_COLUMN)).otherwise(0)
    return SlicedFrame(
        bucketed_df.select(*rows.columns, slice_no.alias(SLICE_COLUMN)),
        keys,
        position,
        True,
    )


def slice_by_sorting(
    rows: DataFrame, keys: Sequence[str], position: Column
) -> SlicedFrame:
    """Slice by any sortable ``position``, including strings, at the cost of one range shuffle."""
    if find_hot_groups(rows, keys) is None:
        return single_slice_per_group(rows, keys, position)
    partitioned_df = rows.repartitionByRange(
        _slice_count(rows, rows.count()), *keys, position
    )
    # Every query plan resamples the range bounds, so checkpoint to keep slices stable on reuse.
    checkpointed_df = checkpoint(
        partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id())
    )
    return SlicedFrame(checkpointed_df, keys, position, True)


def repartition_by_slice(sliced: SlicedFrame) -> SlicedFrame:
    """Repartition materialised rows by slice so that per-slice windows need no further shuffle.

    This shuffles less data than a window, which would include ``position`` as an extra column.
    """
    # Without an explicit count, Spark coalesces by byte size, so narrower rows mean more per task.
    # Whole slices fill partitions unevenly, so double the current partition count.
    max_partitions = int(
        sliced.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(2 * max(sliced.rows.rdd.getNumPartitions(), 1), max_partitions)
    if not sliced.has_hot_groups:
        return sliced.with_rows(sliced.rows.repartition(num_partitions, *sliced.keys))
    # Pre-sorting hot groups improves shuffle compression and makes the window's sort cheaper.
    sorted_df = sliced.rows.sortWithinPartitions(sliced.position)
    return sliced.with_rows(
        sorted_df.repartition(num_partitions, *sliced.keys, SLICE_COLUMN)
    )


def with_running_sums(
    sliced: SlicedFrame, values: Mapping[str, Column], look_ahead: bool = False
) -> DataFrame:
    """Add ``<name>_through`` (inclusive running sum) and ``<name>_total`` for each of ``values``.

    With ``look_ahead``, also add ``<name>_next``: the value of the next row in the group.
    """
    slice_window = sliced.within_slice
    group_window = sliced.across_slices
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)

    local_cols = {}
    for name, value in values.items():
        local_cols[f"{name}_through"] = F.sum(value).over(
            slice_window.rowsBetween(*running_frame)
        )
        local_cols[f"{name}_total"] = F.sum(value).over(
            slice_window.rowsBetween(*full_frame)
        )
        if look_ahead:
            local_cols[f"{name}_next"] = F.lead(value).over(slice_window)
    if not sliced.has_hot_groups:
        return sliced.rows.withColumns(local_cols)

    slice_aggs = []
    offset_cols = {}
    combined_cols = {}
    for name, value in values.items():
        slice_aggs.append(F.sum(value).alias(f"{name}_sum"))
        slice_sum = F.col(f"{name}_sum")
        offset_cols[f"{name}_earlier"] = (
            F.sum(slice_sum).over(group_window.rowsBetween(*running_frame)) - slice_sum
        )
        offset_cols[f"{name}_overall"] = F.sum(slice_sum).over(
            group_window.rowsBetween(*full_frame)
        )
        combined_cols[f"{name}_through"] = F.col(f"{name}_through") + F.col(
            f"{name}_earlier"
        )
        combined_cols[f"{name}_total"] = F.col(f"{name}_overall")
        if look_ahead:
            slice_aggs.append(F.min_by(value, sliced.position).alias(f"{name}_first"))
            offset_cols[f"{name}_beyond"] = F.lead(f"{name}_first").over(group_window)
            combined_cols[f"{name}_next"] = F.coalesce(f"{name}_next", f"{name}_beyond")

    slice_keys = [*sliced.keys, SLICE_COLUMN]
    slice_totals_df = (
        sliced.rows.groupBy(*slice_keys).agg(*slice_aggs).withColumns(offset_cols)
    )
    # The window already partitioned and sorted the rows by slice, so a merge join avoids a reshuffle.
    offsets_df = slice_totals_df.select(*slice_keys, *offset_cols).hint("merge")
    joined_df = sliced.rows.withColumns(local_cols).join(offsets_df, slice_keys)
    return joined_df.withColumns(combined_cols).drop(*offset_cols)


def with_row_number(sliced: SlicedFrame, output_col: str) -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    numbered_df = with_running_sums(sliced, {output_col: F.lit(1)})
    return numbered_df.withColumnRenamed(f"{output_col}_through", output_col).drop(
        f"{output_col}_total", SLICE_COLUMN
    )
