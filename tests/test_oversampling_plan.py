"""Tests for oversampling shuffles when the neighbour pairs exceed the broadcast threshold."""

import re

from rarecast import DEFAULTS
from rarecast.operators.oversampling import generate_synthetic_rows
from rarecast.plans import cohort
from rarecast.session import BROADCAST_BYTES_KEY
from tests.odd_tables import make_patient, patients_table
from tests.support import assert_same_rows, temporary_spark_conf, write_tables


def test_shuffles_only_keys_of_synthetic_rows(spark, tmp_path, capsys):
    rows = [
        make_patient(key, age=key / 5, stroke=int(key % 7 == 0)) for key in range(400)
    ]
    data_dir = write_tables(tmp_path, patients=patients_table(rows))
    training_sets = cohort.build_model_inputs(
        spark, data_dir, DEFAULTS, cross_validate=True
    )
    with temporary_spark_conf(spark, {BROADCAST_BYTES_KEY: "0"}):
        shuffled_df = generate_synthetic_rows(training_sets, DEFAULTS)
    shuffled_df.explain("formatted")
    exchanges = re.findall(
        r"\) Exchange\nInput \[(\d+)\]: (.*)", capsys.readouterr().out
    )
    assert len(exchanges) == 2
    assert [width for width, columns in exchanges if "synthetic_no" in columns] == ["2"]
    assert_same_rows(
        shuffled_df.toArrow(),
        generate_synthetic_rows(training_sets, DEFAULTS).toArrow(),
    )
