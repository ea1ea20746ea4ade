"""Compare query results with expected rows, or with the library's SQL specs run in DuckDB."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.sql_specs import sql_spec

# Unrounded ratios and regression results may differ by floating-point error. All other values must match exactly.
INEXACT_COLUMNS = {
    "avg_days_before",
    "avg_wait_hours",
    "median_wait_hours",
    "revenue_share",
    "cumulative_share",
    "lift",
    "slope",
    "intercept",
    "r_squared",
}


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/**/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def get_spec_rows(data_dir: str, spec_name: str) -> list[dict]:
    return run_sql(data_dir, sql_spec(spec_name)).to_pylist()


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    return _to_arrow_table(result).to_pylist()


def drop_columns(rows: Iterable[Mapping], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: Iterable[Mapping]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual = _sort_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row.keys() == expected_row.keys() and all(
            _values_equal(name, actual_row[name], expected_row[name])
            for name in expected_row
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_spec(
    result: DataFrame | pa.Table, data_dir: str, spec_name: str
) -> None:
    """Assert that the result has the same columns, types and rows as the output of the named SQL spec."""
    actual = _to_arrow_table(result)
    expected = run_sql(data_dir, sql_spec(spec_name))
    assert _column_types(actual) == _column_types(
        expected
    ), f"found {_column_types(actual)}, expected {_column_types(expected)}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_distinct_keys(result: DataFrame | pa.Table, key_col: str) -> None:
    keys = [row[key_col] for row in collect_rows(result)]
    assert None not in keys and len(set(keys)) == len(keys)


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _values_equal(column: str, actual: object, expected: object) -> bool:
    if column in INEXACT_COLUMNS and None not in (actual, expected):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _sort_rows(rows: Iterable[Mapping]) -> list[Mapping]:
    def sort_key(row: Mapping) -> list:
        return [
            (row[name] is None, row[name])
            for name in sorted(row.keys() - INEXACT_COLUMNS)
        ]

    return sorted(rows, key=sort_key)
