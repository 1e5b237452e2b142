"""Compares job output with reference results that DuckDB computes from the same tables."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stowkeep.sources.schemas import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                connection.sql(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return normalize_rows(run_sql(sql, data_dir))


def normalize_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as sorted tuples, with UTC timestamps and normalized JSON strings."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        (
            [_normalize_json(text) for text in column.to_pylist()]
            if name.endswith("_json")
            else column.to_pylist()
        )
        for name, column in zip(table.column_names, table.columns)
    ]
    return in_order(zip(*columns))


def in_order(rows) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, since they may have rounding errors."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [(v is not None, 0 if isinstance(v, float) else v) for v in row]
        return exact_key, [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} vs {_column_types(expected)}"
    assert_same_rows(normalize_rows(actual), normalize_rows(expected))


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the `explain` output. Capturing stdout instead would interleave concurrent writes."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_json(text: str) -> str:
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted
