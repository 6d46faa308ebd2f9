"""Test helpers for comparing results as multisets of rows and inspecting query plans and output files."""

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from playmart.definitions import sql_definition
from playmart.sources.landing import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
_UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|\bSort \[.*\n.*Exchange SinglePartition"


def run_duckdb_query(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB against the tables in a landing directory."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(statement)


def fetch_reference_rows(
    data_dir: str, query_name: str, columns: str = "*"
) -> list[tuple]:
    return run_duckdb_query(
        data_dir, f"SELECT {columns} FROM ({sql_definition(query_name)})"
    ).fetchall()


def assert_matches_reference_sql(
    result: DataFrame, data_dir: str, query_name: str
) -> None:
    expected = run_duckdb_query(data_dir, sql_definition(query_name))
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Tolerates floating-point summation error."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row and not (
            len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        ):
            raise AssertionError(
                f"Found {actual_row} for {expected_row}, among {len(actual)} rows for {len(expected)}"
            )
    assert len(actual) == len(expected), f"Found {len(actual)} rows for {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_plan_scales(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian or nested loop join, scalar or pandas UDF, or single-partition sort."""
    match = re.search(_UNSCALABLE_PLAN_PATTERN, get_physical_plan(df))
    assert not match, match[0]


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def list_partition_folders(table_path: str | Path) -> set[str]:
    return {str(Path(file).parent) for file in data_files(table_path)}


def data_files(folder: str | Path) -> dict[str, int]:
    """Map the relative path of each Parquet file under `folder` to its modification time."""
    files = (path for path in Path(folder).rglob("*.parquet") if path.is_file())
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = repr([value for value in row if not isinstance(value, float)])
        return non_float_key, [
            f"{value + 0.0:.7e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-11, abs_tol=1e-14) or (
            math.isnan(first) and math.isnan(second)
        )
    return first == second
