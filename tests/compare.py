"""Helpers for comparing Spark results with DuckDB reference results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from skypass.plans.sql import expand_template
from skypass.sources.tables import SCHEMAS


def run_sql(data_dir: str | None, statement: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a SQL statement in DuckDB against the standard tables in ``data_dir`` and any extra tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS if data_dir else ():
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(expand_template(statement)).to_arrow_table()


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        _assert_same_values(
            f"size({name})",
            pc.list_value_length(actual),
            pc.list_value_length(expected),
        )
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
    elif pa.types.is_struct(actual.type):
        for field in actual.type.names:
            _assert_same_values(
                f"{name}.{field}",
                pc.struct_field(actual, field),
                pc.struct_field(expected, field),
            )
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-7, atol=1e-5, err_msg=name
        )
    else:
        actual_values, expected_values = (
            column.cast(actual.type).drop_null().to_numpy()
            for column in (actual, expected)
        )
        np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables contain the same rows in any order, comparing doubles within a tolerance."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])


def assert_bitwise_equal(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that the DataFrames are non-empty and contain the same rows in any order, with bit-identical doubles."""
    actual_rows, expected_rows = (
        sorted(map(repr, df.collect())) for df in (actual, expected)
    )
    assert actual_rows and actual_rows == expected_rows


def bytes_per_row(folder: Path) -> float:
    """Return the average on-disk size of a row in a Parquet table."""
    files = list(folder.rglob("*.parquet"))
    return sum(file.stat().st_size for file in files) / sum(
        pq.read_metadata(file).num_rows for file in files
    )
