"""Helpers for building test tables and comparing results with each other or with reference SQL."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from wattyard.plans.sql_checks import build_check_sql
from wattyard.sources.tables import SCHEMAS, Business

Rows = list[dict[str, Any]]

# These operators either pair all rows of two tables or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def arrow_table(table_name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table with a source table's schema, filling missing columns with null."""
    ddl = SCHEMAS[table_name]
    for spark_type, duckdb_type in [
        ("timestamp_ntz", "timestamp"),
        ("array<", ""),
        ("<", "("),
    ]:
        ddl = ddl.replace(spark_type, duckdb_type)
    ddl = ddl.replace(">", ")", 1).replace(">", "[]")
    with duckdb.connect() as connection:
        connection.execute(f"CREATE TABLE shape ({ddl})")
        schema = pa.table(connection.sql("FROM shape")).schema
    return pa.Table.from_pylist(list(rows), schema)


def write_table(
    data_dir: str | Path, table_name: str, rows: Iterable[Mapping[str, Any]]
) -> None:
    pq.write_table(arrow_table(table_name, rows), f"{data_dir}/{table_name}.parquet")


def source(spark: SparkSession, table_name: str, *rows: Mapping[str, Any]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def business(spark: SparkSession, **tables: Iterable[Mapping[str, Any]]) -> Business:
    """Build a business database from rows keyed by table name. Omitted tables are empty."""
    return Business(
        lambda table_name: source(spark, table_name, *tables.get(table_name, ()))
    )


def collect_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def run_named_sql(query_name: str, data_dir: str) -> Rows:
    """Run one of the library's named SQL queries on the Parquet files in ``data_dir``."""
    return run_sql(build_check_sql(query_name), data_dir)


def run_sql(statement: str, data_dir: str) -> Rows:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(statement)).to_pylist()


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match as multisets, with the same column order and a float tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order)
    ):
        assert list(actual_row) == list(expected_row)
        assert _values_match(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def sequential_greedy_links(links: list[tuple], max_degree: int) -> list[tuple]:
    """Greedily select (cost, a, b) links in sorted order, up to ``max_degree`` per node."""
    degree, accepted = Counter(), []
    for _, a, b in sorted(links):
        if degree[a] < max_degree and degree[b] < max_degree:
            degree.update((a, b))
            accepted.append((a, b))
    return sorted(accepted)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark configs. On exit they revert to defaults, not previous values."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@contextmanager
def watching_plans(watch: Callable[[str], None]) -> Iterator[None]:
    """Call ``watch`` with the physical plan of each DataFrame written, checkpointed or collected."""

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args: Any) -> Any:
            watch(df._jdf.queryExecution().executedPlan().toString())
            return action(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            ClassicFrame, "write", property(with_plan_capture(ClassicFrame.write.fget))
        )
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(
                ClassicFrame, name, with_plan_capture(getattr(ClassicFrame, name))
            )
        yield


def assert_scalable(plan: str) -> None:
    assert not any(operator in plan for operator in UNSCALABLE_OPERATORS), plan


def _order(row: Mapping[str, Any]) -> list[str]:
    def to_sort_key(value: Any) -> str:
        if isinstance(value, list):
            return str([to_sort_key(item) for item in value])
        # The small offset keeps values with few decimal places off rounding boundaries.
        return (
            f"{float(value) + 1.23e-6:.4f}"
            if isinstance(value, float | Decimal)
            else str(value)
        )

    return [to_sort_key(value) for value in row.values()]


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right
