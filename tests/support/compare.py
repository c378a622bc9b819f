"""Helpers for comparing DataFrames with expected rows and reference SQL results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from tests.support.datasets import ALL_TABLES


def collect_tuples(df, *columns):
    """Collect a DataFrame's rows as tuples, preserving row order."""
    return _arrow_to_tuples((df.select(*columns) if columns else df).toArrow())


def assert_same_rows(df, expected):
    """Assert that the rows match ``expected`` in any order. Each expected dict needs at least the DataFrame's columns."""
    columns = df.columns
    _assert_multisets_equal(
        collect_tuples(df), [tuple(row[name] for name in columns) for row in expected]
    )


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for name in ALL_TABLES:
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def query_tuples(query, data_dir):
    return _arrow_to_tuples(run_sql(query, data_dir))


def assert_matches_sql(df, query, data_dir):
    """Assert that column names, types and rows match the query result, including row order if it ends with ORDER BY."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    if query.strip().splitlines()[-1].startswith("ORDER BY"):
        assert _arrow_to_tuples(actual) == _arrow_to_tuples(expected)
    elif pa.float64() in actual.schema.types:
        sort_keys = [(name, "ascending") for name in actual.column_names]
        for actual_column, expected_column in zip(
            actual.sort_by(sort_keys).columns, expected.sort_by(sort_keys).columns
        ):
            assert actual_column.to_pylist() == [
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_column.to_pylist()
            ]
    else:
        _assert_multisets_equal(_arrow_to_tuples(actual), _arrow_to_tuples(expected))


def _arrow_to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _assert_multisets_equal(actual, expected):
    unexpected = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    assert (list(unexpected)[:5], list(missing)[:5]) == (
        [],
        [],
    ), f"{unexpected.total()} surplus, {missing.total()} missing"
