"""Tests for cleaning rules and categorical encoding."""

import math
from dataclasses import replace

import pytest

from rarecast import DEFAULTS
from rarecast.operators import cleaning
from rarecast.operators.encoding import encode
from rarecast.plans import cohort
from tests.odd_tables import make_patient, patients_table
from tests.support import assert_same_rows


def make_cohort(spark, column, values):
    rows = [make_patient(key, **{column: value}) for key, value in enumerate(values)]
    return spark.createDataFrame(patients_table(rows))


def collect_column(df, column):
    return [row[column] for row in df.orderBy("id").collect()]


def test_age_groups_include_lower_bound_only(spark):
    ages = [-1.0, 0.0, 17.9, 18.0, 45.0, 65.0, 99.9, 100.0, None, math.nan]
    binned_df = cleaning.with_age_group(make_cohort(spark, "age", ages), DEFAULTS)
    in_range_groups = ["Child", "Child", "Adult", "Middle-aged", "Senior", "Senior"]
    assert collect_column(binned_df, "age_group") == [
        None,
        *in_range_groups,
        None,
        None,
        None,
    ]


def test_excluded_rows_contribute_to_imputed_value(spark):
    rows = [
        make_patient(1, bmi=None),
        make_patient(2, gender=None),
        make_patient(3, gender="Other", bmi=45.0),
    ]
    cleaned_df = cleaning.clean(spark.createDataFrame(patients_table(rows)), DEFAULTS)
    assert collect_column(cleaned_df, "bmi") == [35.0, 25.0]


@pytest.mark.parametrize(
    ("strategy", "fill"), [("mean", 4.0), ("median", 3.0), ("mode", None)]
)
def test_imputation_strategy_is_configurable(spark, caplog, strategy, fill):
    df = make_cohort(spark, "bmi", [1.0, 2.0, 4.0, 9.0, math.inf])
    cleaned_df = cleaning.clean(df, replace(DEFAULTS, fill_strategy=strategy))
    assert collect_column(cleaned_df, "bmi") == [1.0, 2.0, 4.0, 9.0, fill]
    assert ("Unknown fill strategy" in caplog.text) == (fill is None)


def test_missing_columns_log_warnings_without_failing(spark, caplog):
    df = spark.createDataFrame(
        [(1, "Yes"), (2, "No")], "id bigint, ever_married string"
    )
    cleaned_df = cleaning.clean(cleaning.drop_unused_columns(df, DEFAULTS), DEFAULTS)
    encoded = encode(cleaning.with_age_group(cleaned_df, DEFAULTS), DEFAULTS)
    assert encoded.rows.columns == ["id", "ever_married_Yes"]
    assert all(
        repr(name) in caplog.text for name in ("clinic_id", "bmi", "gender", "age")
    )


def test_gender_is_label_encoded_only_if_all_values_are_mapped(spark):
    label_encoded_df = encode(
        make_cohort(spark, "gender", ["Male", "Female"]), DEFAULTS
    ).rows
    assert collect_column(label_encoded_df, "gender") == [0, 1]
    one_hot_df = encode(
        make_cohort(spark, "gender", ["Male", "Female", None]), DEFAULTS
    ).rows
    assert "gender" not in one_hot_df.columns
    assert collect_column(one_hot_df, "gender_Male") == [1, 0, 0]


def test_decode_encode_round_trip(spark, odd_dir):
    stage = encode(cohort.load_cleaned_patients(spark, odd_dir, DEFAULTS), DEFAULTS)
    reencoded_df = stage.encoding.encode(stage.encoding.decode(stage.rows))
    assert_same_rows(reencoded_df.toArrow(), stage.rows.toArrow())


def test_high_cardinality_raises_instead_of_truncating(spark):
    df = make_cohort(spark, "work_type", [f"job {i}" for i in range(30)])
    with pytest.raises(ValueError, match="more than 20 category values"):
        encode(df, replace(DEFAULTS, max_levels=20))
