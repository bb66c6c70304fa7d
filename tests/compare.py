"""Helpers for comparing Spark results with DuckDB query results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.sources.schemas import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` with each table in ``data_dir`` registered as a view. NaN is read as null."""
    with duckdb.connect() as connection:
        for table, columns in SCHEMAS.items():
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                select_list = ", ".join(
                    (
                        f"if(isnan({name}), NULL, {name}) AS {name}"
                        if dtype == "double"
                        else name
                    )
                    for name, dtype in columns.items()
                )
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT {select_list} FROM '{files}'"
                )
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    exact_cols = [column for column in table.columns if column.type != pa.float64()]
    rounded_cols = [
        pc.round(column, 5) for column in table.columns if column.type == pa.float64()
    ]
    sort_keys = [
        column
        for column in exact_cols + rounded_cols
        if not pa.types.is_list(column.type)
    ]
    key_table = pa.table(
        sort_keys, names=[str(position) for position in range(len(sort_keys))]
    )
    return table.take(
        pc.sort_indices(
            key_table, [(name, "ascending") for name in key_table.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match within float tolerance, ignoring row order."""
    actual, expected = (
        _sort_rows(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.type == right.type, f"{name} is {left.type}, not {right.type}"
        if left.type == pa.float64():
            assert left.is_null().equals(right.is_null()), f"{name} has other nulls"
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), 1e-7, 1e-9, err_msg=name
            )
        else:
            assert left.equals(right), f"{name} differs"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``actual`` matches the result of ``sql`` on the tables in ``data_dir``."""
    assert_same_rows(actual, run_sql(data_dir, sql))
