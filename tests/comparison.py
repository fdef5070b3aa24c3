"""Compare a Spark result with rows from DuckDB or from plain Python."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.sources import datasets


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each dataset in ``data_dir``."""
    connection = duckdb.connect()
    for name in datasets.SCHEMAS:
        path = data_dir / f"{name}.parquet"
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
            )
    return connection


def assert_matches_sql(result: DataFrame, statement: str, data_dir) -> None:
    with connect_duckdb(data_dir) as connection:
        assert_same_table(result.toArrow(), connection.sql(statement).to_arrow_table())


def assert_same_table(
    actual: pa.Table, expected: pa.Table, rtol: float = 1e-9, atol: float = 1e-12
) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats use a tolerance; NaN is distinct from null."""
    actual, expected = _normalize_types(actual), _normalize_types(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in [
            *(n for n in actual.column_names if n not in float_cols),
            *float_cols,
        ]
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        matches = pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
        if name in float_cols:
            matches = matches & np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=rtol,
                atol=atol,
                equal_nan=True,
            )
        else:
            matches = (
                matches & pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
            )
        mismatches = np.flatnonzero(~matches)[:3]
        assert (
            matches.all()
        ), f"{name}: got {actual.take(mismatches).to_pylist()}, expected {expected.take(mismatches).to_pylist()}"


def _normalize_types(table: pa.Table) -> pa.Table:
    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        return (
            pa.string()
            if pa.types.is_large_string(dtype) or pa.types.is_string_view(dtype)
            else dtype
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )
