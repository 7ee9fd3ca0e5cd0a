"""Tests for training in a SparkSession created outside the library."""

import pytest

from rarecast import DEFAULTS
from rarecast.plans import cohort

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.mark.parametrize(("given", "expected"), [(None, "8000"), ("9000", "9000")])
def test_sets_huge_method_limit_unless_configured(spark, odd_dir, given, expected):
    original_limit = spark.conf.get(HUGE_METHOD_LIMIT_KEY)
    spark.conf.unset(HUGE_METHOD_LIMIT_KEY)
    try:
        if given:
            spark.conf.set(HUGE_METHOD_LIMIT_KEY, given)
        cohort.build_model_inputs(spark, odd_dir, DEFAULTS)
        assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == expected
    finally:
        spark.conf.set(HUGE_METHOD_LIMIT_KEY, original_limit)
