"""Helpers for comparing job output with independently computed reference results."""

import math

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ridetally.sources.tables import SCHEMAS
from ridetally.sql import build_sql


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            # Parquet statistics exclude NaN, so DuckDB must not rely on them to simplify comparisons.
            connection.sql(
                f"FROM read_parquet('{data_dir}/{name}.parquet', can_have_nan = true)"
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def load_current_readings(data_dir: str) -> pd.DataFrame:
    """Compute the current readings with DuckDB, sorted by station and timestamp."""
    return run_sql(
        f"FROM ({build_sql('current_readings')}) ORDER BY station_id, ts", data_dir
    ).to_pandas()


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    assert_same_table(df.toArrow(), run_sql(build_sql(query_name), data_dir))


def assert_has_rows(df: DataFrame, expected: list[tuple]) -> None:
    actual = df.toArrow()
    rows = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert_same_table(actual, pa.Table.from_pylist(rows, actual.schema))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for i, values in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(*values), (
                name,
                actual.slice(i, 1).to_pylist(),
                expected.slice(i, 1).to_pylist(),
            )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
