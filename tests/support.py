"""Helpers for writing test tables and comparing results."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq


def write_tables(data_dir, **tables):
    for name, table in tables.items():
        pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def read_pandas(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


def to_sorted_pandas(df, *sort_columns):
    """Convert a Spark DataFrame to a pandas DataFrame sorted by ``sort_columns``."""
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def job_name(value):
    return getattr(value, "__name__", "sql")


@contextmanager
def temporary_spark_conf(spark, options):
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in options:
            spark.conf.unset(name)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def _sort_table(table):
    """Sort rows, comparing floats last and rounded so floating-point error cannot reorder them."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value + 0:.6g}" if isinstance(value, float) else "" for value in row
        ]

    rows = list(zip(*[column.to_pylist() for column in table.columns]))
    sorted_indices = sorted(range(len(rows)), key=lambda i: sort_key(rows[i]))
    return table.take(pa.array(sorted_indices, "int64"))


def _type_names(table):
    """Return column type names, ignoring time zones and list element nullability."""
    dtypes = [getattr(dtype, "value_type", dtype) for dtype in table.schema.types]
    return [
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype) for dtype in dtypes
    ]


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names, actual.column_names
    assert _type_names(actual) == _type_names(expected), (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual = _sort_table(actual.cast(expected.schema))
    expected = _sort_table(expected)
    for name in expected.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            differences = [
                (a, b)
                for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if a != b
            ]
            assert not differences, (name, differences[:5])


def assert_matches_sql(df, sql, data_dir):
    assert_same_rows(df.toArrow(), run_sql(sql, data_dir))
