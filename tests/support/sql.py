"""Helpers for comparing Spark results with their SQL definitions, executed in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartilha.definitions import prepend_dependencies
from cartilha.schema import INPUT_SCHEMAS


def select(folder: str | Path, query: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query that can reference the input tables in ``folder``, the SQL definitions and ``extra_tables``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS.keys() - extra_tables.keys():
            path = Path(folder, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        for name, table in extra_tables.items():
            conn.from_arrow(table).create(name)
        return conn.sql(prepend_dependencies(query)).to_arrow_table()


def query_sql_definition(
    folder: str | Path, name: str, **extra_tables: pa.Table
) -> pa.Table:
    return select(folder, f"SELECT * FROM {name}", **extra_tables)


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a tolerance because summation order can vary."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns, strict=True
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.null_count == expected_col.null_count, f"nulls in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(
                    actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                )
                if pair[0] != pair[1]
            ]
            assert not mismatches, f"{name}: {mismatches[:3]}"
