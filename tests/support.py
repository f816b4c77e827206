"""Test helpers for building small input tables and comparing results with reference SQL."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.schemas import INPUT_TABLES, Table
from vitrine.sources.tables import literal_table, table_path

NOON = datetime(2026, 6, 1, 12)

Rows = Sequence[Mapping[str, object]]


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return literal_table(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def create_table_df(spark: SparkSession, table: Table, rows: Rows) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    return literal_table(spark, rows, table.schema)


def evaluate_expression(
    spark: SparkSession,
    expression: Column,
    values: Iterable[object],
    data_type: str = "string",
) -> list:
    """Evaluate an expression on column `v` for each input value."""
    return [
        row[0]
        for row in create_df(spark, f"v {data_type}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def write_tables(data_dir: Path, tables: Mapping[Table, Rows]) -> str:
    """Write all input tables as Parquet and return the directory path. Tables not in `tables` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = pa.Table.from_pylist(
            list(tables.get(table, [])), to_arrow_schema(table.schema)
        )
        pq.write_table(arrow_table, table_path(str(data_dir), table))
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(table_path(data_dir, table)).create_view(table.name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def plain(value: object) -> object:
    """Recursively convert rows, structs and arrays to nested tuples."""
    if isinstance(value, Mapping):
        return plain(list(value.values()))
    return tuple(map(plain, value)) if isinstance(value, list | tuple) else value


def _sort_key(value: object) -> str:
    if isinstance(value, tuple):
        return "\0".join(map(_sort_key, value))
    return f"{value + 0:.7f}" if isinstance(value, float | Decimal) else repr(value)


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(plain, rows), key=_sort_key)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as deterministically sorted tuples, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    return type(one) is type(other) and one == other


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows match in any order, including duplicates. Only doubles are compared with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert actual_df.columns == expected_columns
    assert_same_rows(actual_df.collect(), expected_rows)
