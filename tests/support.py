"""Helpers to build small DataFrames and compare results with expected rows or DuckDB queries."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.tables import TABLE_SCHEMAS
from tillwatch.schemas import to_ddl


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the system time zone."""
    columns = [
        map(_normalize_value, column.to_pylist()) for column in df.toArrow().columns
    ]
    return list(zip(*columns, strict=True))


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its rows."""
    return run_sql(data_dir, query)[1]


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect(
        config={"memory_limit": "2GB", "temp_directory": ""}
    ) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.execute(query)
        column_names = [column[0] for column in result.description]
        return column_names, [
            tuple(map(_normalize_value, row)) for row in result.fetchall()
        ]


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(
    actual: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``actual`` has the expected rows, in any order."""
    actual_rows = sorted(rows(actual), key=_sort_key)
    expected_rows = sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_sort_key
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        pairs = zip(left, right, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``actual`` has the same columns and rows as the DuckDB query result."""
    column_names, expected = run_sql(data_dir, query)
    assert actual.columns == column_names
    assert_rows_equal(actual, expected)


def create_df(
    spark: SparkSession, schema: str, values: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=False)) for row in values]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def table(spark: SparkSession, name: str, values: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with an input table's schema. Omitted trailing columns are null."""
    return create_df(spark, to_ddl(TABLE_SCHEMAS[name]), values)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
