"""k-nearest-neighbour search implemented as a spatial self-join.

A k-d tree built from bounded samples recursively partitions feature space until no cell is
oversized. Each point first searches its own cell, which gives an upper bound on the distance to
its true neighbours. It then queries only the cells within that distance, and the top k results
are kept. Sampling affects only the partitioning: the result is exact, and no cross join is needed.

Identical points cannot be split across cells, so only the first k + 1 duplicates of a point are
searched. Each remaining duplicate is assigned k of those as its neighbours, at distance 0.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rarecast.functions.frames import bounded_collect, create_local_df
from rarecast.functions.numbers import seeded_uniform
from rarecast.kernels.batches import build_feature_matrix, map_groups
from rarecast.kernels.neighbors import KdSplit, NeighborSearch, build_kd_tree
from rarecast.operators.features import Scaler
from rarecast.operators.skew import join_lookup
from rarecast.session import ROWS_PER_TASK_KEY, checkpoint, rows_per_task

POINT_KEYS = ("fit", "measures", "bits")
# Searching a point costs far more than sorting a row, so cells are smaller than regular tasks
# by this factor. Beyond TARGET_CELL_COUNT cells, the cell size grows, up to the regular task size.
ROWS_PER_POINT = 50
TARGET_CELL_COUNT = 20_000
CELLS_PER_TASK = 6
SAMPLE_POINTS_PER_CELL = 32
MIN_SAMPLE_POINTS = 4
# Maximum number of sampled feature values that one task uses to split a cell.
MAX_SAMPLE_VALUES = 1 << 22
# Splits are sent to every task, so exceeding this limit is an error.
MAX_CELL_SPLITS = 1 << 21
RECALL_SAMPLE_POINTS = 1000


def nearest_neighbors(
    points: DataFrame,
    sizes: Mapping[int, int],
    scalers: Mapping[int, Scaler],
    bit_count: int,
    k: int,
    max_miss_rate: float = 0.0,
) -> DataFrame:
    """Pair each point with each of its ``k`` nearest neighbours in the same fit.

    ``points`` holds fit, id, measures, bits and any other columns, for one or more similar point
    sets of the given ``sizes``. The result adds the neighbour's columns as ``neighbor_<name>``,
    the Euclidean ``distance`` after the fit's scaling, and ``neighbor_no``.

    A positive ``max_miss_rate`` makes the search approximate. If an exact recall check on a
    sample stays within that rate, all cross-cell queries are skipped, avoiding two of the three
    shuffles. Otherwise, the search skips as many queries as the rate provably allows.
    """
    if min(sizes.values(), default=0) <= k:
        raise ValueError(
            f"Finding {k} neighbours takes at least {k + 1} minority rows, "
            f"but there are only {min(sizes.values(), default=0)}"
        )
    capped_points = checkpoint(_cap_duplicates(points, k))
    search_points = capped_points.drop("copies")

    weights = {fit: 1 / np.array(scaler.spreads) for fit, scaler in scalers.items()}
    cell_limit = max(
        rows_per_task(points.sparkSession), 2 * SAMPLE_POINTS_PER_CELL, 2 * k + 2
    )
    search = NeighborSearch([None], weights, bit_count, k, max_miss_rate, cell_limit)
    pairs = _search_neighbors(
        search_points,
        sum(sizes.values()),
        _partition_into_cells(search_points, sizes, search),
    )
    return pairs.unionByName(_link_excess_duplicates(points, capped_points, k))


def _cap_duplicates(points: DataFrame, k: int) -> DataFrame:
    """Keep at most k + 1 duplicates of each point. Row k + 1 lists all of them in ``copies``."""
    window = Window.partitionBy(*POINT_KEYS).orderBy("id")
    copy_no = F.col("copy_no")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    duplicates = F.collect_list(F.struct(*_neighbor_columns(points))).over(
        cumulative_window
    )
    # Spark also applies this limit before the shuffle, so heavily duplicated points cause no skew.
    capped_points = points.withColumn("copy_no", F.row_number().over(window)).filter(
        copy_no <= k + 1
    )
    return capped_points.withColumn("copies", F.when(copy_no > k, duplicates)).drop(
        "copy_no"
    )


def _max_points_per_cell(spark: SparkSession) -> int:
    return max(rows_per_task(spark) // ROWS_PER_POINT, SAMPLE_POINTS_PER_CELL)


def _assign_cells(points: DataFrame, search: NeighborSearch) -> DataFrame:
    cell_udf = F.arrow_udf(
        lambda fit, measures, bits: search.homes(fit, measures, bits), "int"
    )
    cell = cell_udf(*POINT_KEYS) if search.nodes[0] else F.col("fit")
    return points.select("fit", *_neighbor_columns(points), cell.alias("cell"))


def _partition_into_cells(
    points: DataFrame, sizes: Mapping[int, int], search: NeighborSearch
) -> NeighborSearch:
    """Partition feature space, then keep splitting cells until none exceeds the size limit."""
    max_size, largest_fit = max((size, fit) for fit, size in sizes.items())
    target_size = max(
        _max_points_per_cell(points.sparkSession), max_size // TARGET_CELL_COUNT
    )
    target_size = min(target_size, search.cell_limit // 2)
    oversized = [(largest_fit, max_size)] if max_size > target_size else []
    for attempt in count():
        if not oversized:
            return search
        search = _split_oversized_cells(points, search, oversized, target_size, attempt)
        oversized = []
        if max_size > search.cell_limit:
            counts = _assign_cells(points, search).groupBy("cell").count()
            oversized = counts.filter(F.col("count") > search.cell_limit).collect()


def _split_oversized_cells(
    points: DataFrame,
    search: NeighborSearch,
    oversized: list[tuple[int, int]],
    target_size: int,
    seed: int,
) -> NeighborSearch:
    """Split each (cell, size) within a single task into cells of about ``target_size`` points."""

    def compute_splits(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("id")
        features = build_feature_matrix(
            sample["measures"], sample["bits"], search.bit_count
        )
        fit, node = divmod(sample["cell"][0].as_py(), len(search.nodes))
        nodes = build_kd_tree(
            features, search.weights[fit], MIN_SAMPLE_POINTS, SAMPLE_POINTS_PER_CELL
        )
        splits = [[node, index, *split] for index, split in enumerate(nodes) if split]
        return pa.table({"cut": pa.array(splits, pa.list_(pa.float64()))})

    # All fits share one k-d tree, so each leaf is split using the fit with the most points in it.
    largest_by_node = {
        entry[0] % len(search.nodes): entry
        for entry in sorted(oversized, key=lambda c: c[::-1])
    }
    max_sample_size = MAX_SAMPLE_VALUES / (
        len(next(iter(search.weights.values()))) + search.bit_count
    )
    max_sample_size = max(max_sample_size, 4 * SAMPLE_POINTS_PER_CELL)
    target_fraction = SAMPLE_POINTS_PER_CELL / target_size
    fractions = [
        (cell, min(target_fraction, max_sample_size / size))
        for cell, size in largest_by_node.values()
    ]
    fractions = create_local_df(
        points.sparkSession, fractions, "cell int, share double"
    )
    splits_df = (
        _assign_cells(points, search)
        .join(F.broadcast(fractions), "cell")
        .filter(seeded_uniform(seed, F.lit("cells"), "id") < F.col("share"))
        .groupBy("cell")
        .applyInArrow(compute_splits, "cut array<double>")
    )
    error_context = f"cuts between cells; raise {ROWS_PER_TASK_KEY}"
    splits = bounded_collect(
        splits_df, MAX_CELL_SPLITS - len(search.nodes) // 2, error_context
    )
    nodes, node_ids = list(search.nodes), {}
    for node, index, axis, left_end, right_start, left in sorted(
        row.cut for row in splits
    ):
        nodes[node_ids.get((node, index), int(node))] = KdSplit(
            int(axis), left_end, right_start, len(nodes)
        )
        node_ids[node, left], node_ids[node, left + 1] = len(nodes), len(nodes) + 1
        nodes += [None, None]
    return search._replace(nodes=nodes)


def _is_single_cell_recall_sufficient(
    assigned_points: DataFrame, num_points: int, search: NeighborSearch
) -> bool:
    """Check that the single-cell miss rate plus four standard errors is below the allowed rate."""
    if not search.nodes[0]:
        return True
    if (
        not search.misses
        or len(search.weights) > 1
        or num_points < 2 * RECALL_SAMPLE_POINTS
    ):
        return False
    is_sampled = (
        seeded_uniform(0, F.lit("audit"), "id") < RECALL_SAMPLE_POINTS / num_points
    )
    find_exact_neighbors = partial(
        search.audit, assigned_points.filter(is_sampled).toArrow()
    )
    pair_schema = "fit int, id long, cell int, neighbor_id long, neighbor_cell int, distance double"
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbor_id")
    )
    (miss_rate_bound,) = (
        assigned_points.filter(~is_sampled)
        .mapInArrow(find_exact_neighbors, pair_schema)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= search.neighbors)
        .groupBy("id")
        .agg(
            F.avg((F.col("cell") != F.col("neighbor_cell")).cast("int")).alias("missed")
        )
        .agg(F.avg("missed") + 4 * F.stddev("missed") / F.sqrt(F.count("*")))
        .first()
    )
    undersized = (
        assigned_points.groupBy("cell")
        .count()
        .filter(F.col("count") <= search.neighbors)
    )
    return (
        miss_rate_bound is not None
        and miss_rate_bound < search.misses
        and undersized.isEmpty()
    )


def _neighbor_columns(points: DataFrame) -> list[str]:
    """Return the columns that are also output for each neighbour, starting with id."""
    return ["id", *[name for name in points.columns if name not in ("fit", "id")]]


def _search_neighbors(
    points: DataFrame, num_points: int, search: NeighborSearch
) -> DataFrame:
    spark = points.sparkSession
    columns = _neighbor_columns(points)
    # By default Spark sizes partitions by bytes, which is a poor proxy for search cost.
    required_partitions = math.ceil(
        num_points / (CELLS_PER_TASK * _max_points_per_cell(spark))
    )
    num_partitions = max(spark.sparkContext.defaultParallelism, required_partitions)

    def apply_per_cell(
        df: DataFrame, function: Callable, extra_ddl: str, *sort_columns: Column
    ) -> DataFrame:
        schema = StructType(
            [*points.select("fit", *columns).schema, *StructType.fromDDL(extra_ddl)]
        )
        partitioned = df.repartition(
            min(num_partitions, len(search.nodes) * len(search.weights)), "cell"
        )
        partitioned = partitioned.sortWithinPartitions("cell", *sort_columns)
        return partitioned.mapInArrow(partial(map_groups, function, "cell"), schema)

    assigned_points = _assign_cells(points, search)
    neighbor_ddl = "".join(
        f"neighbor_{name} {dtype}, " for name, dtype in points.select(columns).dtypes
    )
    if _is_single_cell_recall_sufficient(assigned_points, num_points, search):
        search_within_cell = partial(search.answer_at_home, columns)
        return apply_per_cell(
            assigned_points,
            search_within_cell,
            f"{neighbor_ddl} distance double, neighbor_no int",
        )

    query_ddl = "cell int, resident boolean, known array<double>, positions array<int>"
    queries = apply_per_cell(assigned_points, search.plan_visits, query_ddl)
    run_queries = partial(search.answer_visits, columns)
    distance_window = Window.partitionBy("fit", "id").orderBy("distance", "neighbor_id")
    return (
        apply_per_cell(
            queries, run_queries, f"{neighbor_ddl} distance double", F.desc("resident")
        )
        .withColumn("neighbor_no", F.row_number().over(distance_window))
        .filter(F.col("neighbor_no") <= search.neighbors)
    )


def _link_excess_duplicates(
    points: DataFrame, capped_points: DataFrame, k: int
) -> DataFrame:
    columns = _neighbor_columns(points)
    duplicate_groups = capped_points.filter(F.col("copies").isNotNull()).select(
        *POINT_KEYS, "copies"
    )
    row_bytes = 8 * (k + 2) * (F.size("measures") + F.size("bits") + 8 + len(columns))
    return (
        join_lookup(points, duplicate_groups, POINT_KEYS, row_bytes=row_bytes)
        .filter(F.col("id") > F.col("copies")[k]["id"])
        .select(
            *points.columns, F.posexplode(F.slice("copies", 1, k)).alias("at", "copy")
        )
        .select(
            *points.columns,
            *[F.col("copy")[name].alias(f"neighbor_{name}") for name in columns],
            F.lit(0.0).alias("distance"),
            (F.col("at") + 1).alias("neighbor_no"),
        )
    )
