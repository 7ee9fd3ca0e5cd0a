"""Training rows cached on the executors as numpy blocks, for iterative learners.

Each pass sums a statistic over all blocks, and only the sums leave the executors. Boosting makes
hundreds of passes, so they run on an RDD to avoid repeating query planning and row
conversion on every pass.
"""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Hashable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.kernels.batches import (
    BLOCK_BYTES,
    buffer_output,
    map_blocks,
    map_block_runs,
    pack_blocks,
)
from rarecast.session import broadcast_bytes, rows_per_task, shared_folder

UPDATES_PER_CHECKPOINT = 10
# Maximum number of tasks whose partial sums are merged by a single task.
FAN_IN = 32
# Maximum rows per partition, as a multiple of the usual rows per task.
MAX_PARTITION_SIZE_FACTOR = 4
# The JVM sees only pickled bytes; serialising those again would copy them in every pass.
STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

Statistic = Callable[[tuple[int, object]], Iterable[tuple[Hashable, np.ndarray]]]


def tree_sum_by_key(partial_sums: RDD, keys: int) -> RDD:
    """Sum (key, sums) pairs with a tree reduction. Keys must be integers or tuples of integers.

    Each level merges groups of ``FAN_IN`` adjacent partitions. Once there are fewer groups than
    cores, each group's keys are distributed across several tasks.
    """

    def reduce_level(pairs: RDD, num_groups: int) -> RDD:
        num_shards = max(1, min(keys, pairs.context.defaultParallelism // num_groups))
        regrouped = pairs.map(
            lambda pair: ((pair[0][0] // fan_in, pair[0][1]), pair[1])
        )
        return regrouped.reduceByKey(
            operator.add,
            num_groups * num_shards,
            lambda key: key[0] * num_shards + hash(key[1]) % num_shards,
        )

    fan_in, num_groups = FAN_IN, partial_sums.getNumPartitions()
    pairs = partial_sums.mapPartitionsWithIndex(
        lambda partition_id, partition: (
            ((partition_id, key), sums) for key, sums in partition
        )
    )
    while True:
        num_groups = math.ceil(num_groups / fan_in)
        pairs = reduce_level(pairs, num_groups)
        if num_groups == 1:
            return pairs.map(lambda pair: (pair[0][1], pair[1]))


def limit_partition_size(df: DataFrame) -> DataFrame:
    """Repartition if needed so that each partition fits in worker memory while building blocks.

    Spark sizes a scan's partitions by compressed bytes, which can mean ten million narrow rows.
    """
    spark = df.sparkSession
    sizes_df = df.groupBy(F.spark_partition_id()).count()
    total_rows, largest_size = sizes_df.agg(F.sum("count"), F.max("count")).first()
    max_rows = MAX_PARTITION_SIZE_FACTOR * rows_per_task(spark)
    cores = spark.sparkContext.defaultParallelism
    if not total_rows or largest_size <= max_rows:
        return df
    return df.repartition(cores * math.ceil(total_rows / max_rows / cores))


class PrepickledFunction:
    """Pickle a function once for reuse across passes. Tasks receive the unwrapped function.

    Kernels are serialised by value, and every core sits idle while a pass pickles their code.
    """

    def __init__(self, function: Callable):
        self._function = function
        self._pickled = cloudpickle.dumps(function)

    def __call__(self, *args, **kwargs):
        return self._function(*args, **kwargs)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


class CachedBlocks:
    """Context manager that caches ``rows`` as (``key``, block) pairs and unpersists them on exit."""

    lot_bytes = BLOCK_BYTES
    over_partition = staticmethod(map_blocks)

    def __init__(
        self,
        rows: DataFrame,
        build_block: Callable[[pa.Table], object],
        key: str = "fit",
    ):
        shared_folder(rows.sparkSession)
        pack = partial(pack_blocks, build_block, key, self.lot_bytes)
        packed_rdd = rows.mapInArrow(pack, "block binary").rdd
        self._pairs = (
            packed_rdd.map(operator.itemgetter(0))
            .mapPartitions(buffer_output)
            .map(pickle.loads)
        )
        self._stored = [self._pairs.persist(STORAGE_LEVEL)]
        self._updates = 0
        self.partitions = packed_rdd.getNumPartitions()
        self._small_bytes = broadcast_bytes(rows.sparkSession)

    def __enter__(self) -> CachedBlocks:
        return self

    def __exit__(self, *_) -> None:
        self._release(keep=0)

    def reduce(
        self,
        statistic: Statistic,
        keys: int,
        values: int,
        finalise: Callable = lambda _, sums: sums,
    ) -> dict:
        """Sum the arrays from ``statistic`` by key, and return ``finalise(key, sums)`` per key.

        There are at most ``keys`` keys with ``values`` numbers each. Small partial sums are merged
        on the driver; larger ones are tree-reduced and finalised on the executors.
        """
        partial_sums = self._pairs.mapPartitions(
            partial(self.over_partition, statistic)
        )
        if 8 * values * keys * self.partitions <= self._small_bytes:
            totals = partial_sums.reduceByKeyLocally(operator.add)
            results = {key: finalise(key, total) for key, total in totals.items()}
        else:
            totals = tree_sum_by_key(partial_sums, keys)
            results = totals.map(lambda pair: (pair[0], finalise(*pair))).collectAsMap()
        self._release(keep=1)
        return results

    def update(
        self, transform: Callable[[tuple[int, object]], tuple[int, object]]
    ) -> None:
        """Lazily apply ``transform`` to every pair; it runs during the next pass.

        Blocks are checkpointed periodically to truncate the lineage, so losing an executor only
        requires recomputing the last few updates for its partitions.
        """
        self._pairs = self._pairs.mapPartitions(
            lambda pairs: [transform(pair) for pair in pairs]
        )
        self._stored.append(self._pairs.persist(STORAGE_LEVEL))
        self._updates += 1
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            self._pairs.checkpoint()

    def _release(self, keep: int) -> None:
        while len(self._stored) > keep:
            self._stored.pop(0).unpersist()


class CachedRunBlocks(CachedBlocks):
    """Cached blocks stored as lists of runs, for statistics that read each run once.

    Each task keeps one set of sums regardless of how many blocks it reads. Small blocks add no
    overhead, and they limit the memory used by temporary copies while a worker builds a block.
    """

    lot_bytes = 4 << 20
    over_partition = staticmethod(map_block_runs)
