"""Row-level validation and deduplication of inference logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, struct
from pyspark.sql.types import DoubleType, FloatType

from driftmark.functions.text import is_blank
from driftmark.functions.values import column, is_missing_number, quoted

VALIDATION_FLAGS = ("missing_time", "missing_agent", "missing_output")


def with_validation_flags(log: DataFrame, output_col: str) -> DataFrame:
    """Add the three non-null `VALIDATION_FLAGS` columns. `output_col` is the prediction or response column."""
    value = column(output_col)
    is_floating_point = isinstance(
        log.select(value).schema[0].dataType, (DoubleType, FloatType)
    )
    is_output_missing = (
        is_missing_number(value)
        if is_floating_point
        else is_blank(value.cast("string"))
    )
    flags = col("event_ts").isNull(), is_blank(col("agent_name")), is_output_missing
    return log.withColumns(dict(zip(VALIDATION_FLAGS, flags)))


def deduplicate_by_key(
    log: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest `order_by` values per key (nulls lowest) and add the key's row count as `copies`.

    Partial aggregation keeps one row per key and input partition before the shuffle, so hot keys cause no skew.
    """
    latest_row = max_by(
        struct(*map(quoted, log.columns)), struct(*map(quoted, order_by))
    )
    deduplicated = log.groupBy(*map(quoted, key_cols)).agg(
        latest_row.alias("_row"), count("*").alias("copies")
    )
    return deduplicated.select("_row.*", "copies")
