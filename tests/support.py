"""Helpers for building small test inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgermart.plans import definitions
from ledgermart.sources.schemas import INPUT_SCHEMAS

Record = dict[str, Any]


def get_sample_folder(scale_factor: str) -> str:
    """Return the sample data folder for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def make_arrow_table(schema: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema. Missing columns default to null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples. Unlike `createDataFrame`, this accepts ints for decimals."""
    column_names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        make_arrow_table(
            schema, (dict(zip(column_names, row, strict=True)) for row in rows)
        )
    )


def write_input_tables(folder: Path, **tables: Iterable[Record]) -> str:
    """Append a Parquet file to each given table and create any other missing inputs as empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table_folder = folder / f"{name}.parquet"
        if name in tables or not table_folder.exists():
            table_folder.mkdir(parents=True, exist_ok=True)
            file_path = (
                table_folder / f"part-{len(list(table_folder.iterdir())):03d}.parquet"
            )
            pq.write_table(make_arrow_table(schema, tables.get(name, [])), file_path)
    return str(folder)


def read_input_rows(folder: str, name: str) -> list[Record]:
    """Read an input table as a list of records."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def to_records(data: DataFrame | pa.Table) -> list[Record]:
    """Collect rows as dictionaries, converting decimals to integers and timestamps to UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in to_records(selected_df)), key=_sort_key
    )


class SqlReference:
    """Compute reference results by running the SQL definitions in DuckDB on an input folder."""

    def __init__(self, folder: str):
        self.folder = folder
        self.connection = duckdb.connect(config={"temp_directory": ""})
        for name in INPUT_SCHEMAS:
            self.connection.from_arrow(
                pq.read_table(f"{folder}/{name}.parquet")
            ).create(name)

    def table(self, name: str) -> pa.Table:
        for step in [*definitions.resolve_dependencies(name), name]:
            self.connection.sql(
                f"CREATE TABLE IF NOT EXISTS {step} AS {definitions.get_sql(step)}"
            )
        return self.connection.table(name).to_arrow_table()

    def __getitem__(self, name: str) -> list[Record]:
        return to_records(self.table(name))


def assert_matches_reference(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match the reference, ignoring row order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(to_records(actual), to_records(expected))


def assert_same_rows(actual: Iterable[Record], expected: Iterable[Record]) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance."""

    def sort_rows(rows: Iterable[Record]) -> list[Record]:
        return sorted(
            rows, key=lambda row: _sort_key(row[name] for name in sorted(row))
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row.keys() == expected_row.keys() and all(
            _is_close(actual_row[k], expected_row[k]) for k in expected_row
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _normalize_value(value: Any) -> Any:
    if isinstance(value, Decimal):
        return int(value)
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, omitting time zones and engine-specific list element names."""
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def _sort_key(values: Iterable[Any]) -> tuple:
    """Build a sort key with floats last so that rounding errors do not change the row order."""
    exact_keys, float_keys = [], []
    for value in values:
        comparable = str(value) if isinstance(value, list) else value
        exact_keys.append(
            (type(value).__name__, 0 if isinstance(value, float | None) else comparable)
        )
        float_keys.append(value if isinstance(value, float) else 0)
    return exact_keys, float_keys


def _is_close(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected
