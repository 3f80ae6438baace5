"""Helpers for comparing results."""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return [
        {
            name: (
                value.astimezone(timezone.utc) if isinstance(value, datetime) else value
            )
            for name, value in row.items()
        }
        for row in df.toArrow().to_pylist()
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples."""
    return [tuple(record.values()) for record in collect_records(df)]


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    data_type: str,
    values: Sequence,
) -> list:
    """Apply a column function to each value and return the results."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(column_fn(df["value"])))]


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of Spark jobs it triggers."""
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    action()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))


def with_row_counter(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Pass rows through unchanged, incrementing `rows_read` each time they are computed."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def table_records(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table's rows as dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        relation = connection.sql(sql)
        rows = [
            tuple(
                (
                    value.replace(tzinfo=timezone.utc)
                    if isinstance(value, datetime)
                    else value
                )
                for value in row
            )
            for row in relation.fetchall()
        ]
        return list(relation.columns), rows


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles use a tolerance of 1e-9."""
    actual, expected = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data, key=_sort_key
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame's columns and rows match the result of a DuckDB query."""
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df, rows)


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
