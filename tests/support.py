"""Helpers for building small test warehouses and comparing results."""

import csv
import json
import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from grantloom.model import SCHEMAS


def data_folder(scale: str) -> str:
    """Return the directory of the generated tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_rows(path: Path, table: str, rows: Iterable[tuple]) -> None:
    """Write tuples to a single Parquet file using the table's schema."""
    schema = to_arrow_schema(SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write each table as Parquet and return the warehouse location."""
    for table, rows in tables.items():
        write_rows(folder / f"{table}.parquet", table, rows)
    return str(folder)


def read_rows(location: str, table: str) -> list[tuple]:
    """Read a warehouse table as tuples without using Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{location}/{table}.parquet").to_pylist()
    ]


def with_row_numbers(rows: Iterable[tuple]) -> list[tuple]:
    """Prepend a 1-based row number to each row."""
    return [(row_number, *row) for row_number, row in enumerate(rows, 1)]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def csv_rows(path: Path) -> list[list[str]]:
    """Read the header and records of a CSV file or directory of part files without using Spark."""
    rows: list[list[str]] = []
    for part_file in sorted(path.glob("part-*")) if path.is_dir() else [path]:
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += list(csv.reader(file))[1 if rows else 0 :]
    return rows


def json_rows(folder: Path) -> list[dict]:
    """Read all records from a directory of JSON Lines part files without using Spark."""
    part_files = sorted(folder.glob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


def run_duckdb(location: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables at ``location`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(location).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def duckdb_rows(location: str, query: str) -> list[tuple]:
    """Run a query with :func:`run_duckdb` and return the rows as tuples."""
    return [_normalize_value(row) for row in run_duckdb(location, query).to_pylist()]


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(_normalize_value(item) for item in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(item) for item in value)
    return value


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def _sort_key(row: tuple) -> str:
    return repr(
        [round(value, 6) + 0 if isinstance(value, float) else value for value in row]
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(row, expected_row), f"{row!r} is not {expected_row!r}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, location: str, query: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result."""
    expected = run_duckdb(location, query)
    actual_schema = df.schema.simpleString()
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert actual_schema == expected_schema, f"{actual_schema} is not {expected_schema}"
    assert_same_rows(df, expected.to_pylist())
