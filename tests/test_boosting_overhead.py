"""Test the per-pass overhead of boosting, beyond the computation itself."""

import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F
from rarecast.operators import blocks, trees


def test_blocks_are_cached_deserialised_with_disk_spill(spark):
    with blocks.CachedBlocks(
        spark.range(9).withColumn("fit", F.lit(0)), len
    ) as cached_blocks:
        cached_blocks.update(lambda pair: pair)
        storage_levels = [rdd.getStorageLevel() for rdd in cached_blocks._stored]
    assert [(level.deserialized, level.useDisk) for level in storage_levels] == [
        (True, True)
    ] * 2
