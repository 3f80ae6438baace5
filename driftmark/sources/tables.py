"""Schemas of the standard input tables, and helpers for reading tables by name or path."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

_REQUEST = (
    "request_id bigint, event_ts timestamp, ingest_ts timestamp, agent_name string"
)
_FEATURES = "feature_1 double, feature_2 double, feature_3 double, feature_cat_1 string, feature_cat_2 string"

AGENT_LOG_SCHEMA = (
    f"{_REQUEST}, {_FEATURES}, feature_cat_3 string, "
    "prompt string, response string, retrieved_context string, expected_answer string"
)
CLASSIFIER_LOG_SCHEMA = f"{_REQUEST}, {_FEATURES}, prediction string, label string"
LATE_LABELS_SCHEMA = (
    "label_id bigint, request_id bigint, labeled_ts timestamp, label string"
)

BATCH_SETTING = "spark.driftmark.batchBytes"
DEFAULT_BATCH_BYTES = 16 << 30


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet table `name` under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read `table` as a Parquet path if it contains a slash, otherwise as a catalog table or view."""
    return spark.read.parquet(table) if "/" in table else spark.table(table)


def stream_table(
    spark: SparkSession, table: str, schema: str | None = None
) -> DataFrame:
    """Like `read_table`, but stream the table's files as they are added. A path must be a directory.

    Each micro-batch reads up to `spark.driftmark.batchBytes` (at least one file), so a backlog is processed in steps.
    """
    reader = spark.readStream.option(
        "maxBytesPerTrigger", spark.conf.get(BATCH_SETTING, str(DEFAULT_BATCH_BYTES))
    )
    if "/" in table:
        return reader.schema(schema or read_table(spark, table).schema).parquet(table)
    return reader.table(table)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return read_table(spark, table_path(data_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` only if it has so few partitions that most cores would be idle.

    This is only worthwhile before text checks, which cost far more per row than a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.select().rdd.getNumPartitions() < parallelism
        else df
    )


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Fail fast with an error listing every required column missing from `table`."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in dict.fromkeys(columns) if name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{table} lacks the column(s) {', '.join(missing)}")
