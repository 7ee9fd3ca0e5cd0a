"""Test CSV file round trips and exports with unknown schemas. All data is synthetic."""

import csv
from dataclasses import replace
from itertools import product

import pytest

from rarecast import DEFAULTS, plans
from rarecast.plans import exports_sql
from tests.odd_tables import lines_table, make_patient, patients_table
from tests.support import (
    assert_same_rows,
    run_sql,
    write_tables,
)

FILE_EXPORT_SETTINGS = replace(DEFAULTS, export_folder="exports")


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = ' \t\r\n\0,"\\#a\N{BYTE ORDER MARK}\N{LINE SEPARATOR}'
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(special_chars, repeat=length)
    ]
    rows = [
        make_patient(key, gender=text, smoking_status=text)
        for key, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, patients=patients_table(rows))
    assert_same_rows(
        plans.csv_round_trip(spark, data_dir).toArrow(), patients_table(rows)
    )


def test_cleaning_infers_schema_per_file(spark, tmp_path, tight_limits):
    files = {
        1: [
            "id,Gender,bmi,ward",
            "1,Male,20,b",
            "2,Female,N/A,c",
            "3,Other,40,a",
            "4,Male,30",
        ],
        2: [
            "gender,pulse,dose",
            "Male,60,1.5",
            "female,fast,",
            'Ma"le,70,1',
            "Male,1,2,3",
        ],
        3: ["bmi", "heavy", "20", "NA"],
    }
    data_dir = write_tables(tmp_path, export_lines=lines_table(files))
    cleaned = plans.clean_with_inferred_schema(spark, data_dir).collect()
    assert {row[:2]: (dict(row.numbers), row.ones) for row in cleaned} == {
        (1, 2): ({"gender": 0, "bmi": 20}, []),
        (1, 3): ({"gender": 1, "bmi": 30}, ["ward_c"]),
        (1, 5): ({"gender": 0, "bmi": 30}, []),
        (2, 2): ({"dose": 1.5}, []),
        (2, 3): ({"dose": None}, ["gender_female", "pulse_fast"]),
        (3, 2): ({}, ["bmi_heavy"]),
        (3, 3): ({}, []),
        (3, 4): ({}, []),
    }


def test_cleaning_with_inferred_schema_keeps_all_valid_lines(spark, data_dir):
    valid_lines_sql = f"""WITH {exports_sql.EXPORT_CTES} SELECT file_id, line_no FROM body
        WHERE len(fields) <= len(names) AND gender IS DISTINCT FROM 'Other'"""
    cleaned = plans.clean_with_inferred_schema(spark, data_dir).toArrow()
    assert_same_rows(
        cleaned.select(["file_id", "line_no"]), run_sql(valid_lines_sql, data_dir)
    )
