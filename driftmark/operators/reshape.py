"""Reshaping helpers that prepare logs for the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, posexplode

from driftmark.functions.periods import as_instant, is_at_or_after, period_start
from driftmark.functions.values import as_category, as_number, column, literal, quoted
from driftmark.settings import Features


@dataclass(frozen=True)
class OverlappingGroups:
    """Groups that share rows, such as the baseline windows of successive days.

    Attributes:
        key: Name of the group ID column.
        groups: The values of `key`.
        by: Columns that determine group membership, so rows can be aggregated before they are exploded.
        belongs: SQL predicate over `by` and `key` that tests whether a row belongs to a group.
    """

    key: str
    groups: Sequence[int]
    by: Sequence[str]
    belongs: str

    def assign(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per group it belongs to, with the group ID in the `key` column."""
        return df.withColumn(self.key, explode(lit(list(self.groups)))).filter(
            self.belongs
        )


def with_period(log: DataFrame, grain: str = "day") -> DataFrame:
    """Drop rows with a null `event_ts` and add the start of the UTC day or hour as `metric_time`."""
    return log.filter(col("event_ts").isNotNull()).withColumn(
        "metric_time", period_start("event_ts", grain)
    )


def named_agents(log: DataFrame) -> DataFrame:
    """Return the rows with a non-null `agent_name`."""
    return log.filter(col("agent_name").isNotNull())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def column_as_instant(df: DataFrame, col_name: str) -> Column:
    """Convert a time column to an instant based on its data type."""
    return as_instant(column(col_name), df.select(quoted(col_name)).schema[0].dataType)


def column_at_or_after(df: DataFrame, col_name: str, start: Column) -> Column:
    """Test whether a time column is at or after the constant `start`, in a form that allows predicate pushdown."""
    return is_at_or_after(
        column(col_name), df.select(quoted(col_name)).schema[0].dataType, start
    )


def columns_as_doubles(df: DataFrame, col_names: Sequence[str]) -> dict[str, Column]:
    """Map each column name to an expression that converts the column to double."""
    schema = df.select(*map(quoted, col_names)).schema
    return {
        name: as_number(column(name), field.dataType)
        for name, field in zip(col_names, schema)
    }


def categories(features: Features) -> dict[str, Column]:
    """Map each categorical feature to a string expression with nulls replaced by the null label."""
    return {
        name: as_category(column(name), features.null_label)
        for name in features.categorical
    }


def unpivot_numeric(
    df: DataFrame, feature_names: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric features into `id_cols`, `feature` and `value`, dropping null and NaN values.

    `feature` is an index into `feature_names`, since joining and grouping on an integer is several times faster
    than on a string. Call `with_feature_names` after aggregating to restore the names.
    """
    values = array(*columns_as_doubles(df, feature_names).values()).cast(
        "array<double>"
    )
    long_df = df.select(*id_cols, posexplode(values).alias("feature", "value"))
    # Adding zero normalizes -0.0 to 0.0.
    return long_df.filter("value IS NOT NULL AND NOT isnan(value)").selectExpr(
        *id_cols, "feature", "value + 0D AS value"
    )


def unpivot_categorical(
    df: DataFrame, features: Features, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical features into `id_cols`, the `feature` index and the category as `bucket`."""
    values = array(*categories(features).values()).cast("array<string>")
    return df.select(*id_cols, posexplode(values).alias("feature", "bucket"))


def with_feature_names(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Replace the `feature` index column with the corresponding `feature_name`."""
    name_expr = (
        f"array({', '.join(map(literal, feature_names))})[feature]"
        if feature_names
        else "string(NULL)"
    )
    return df.selectExpr(
        *(
            f"{name_expr} AS feature_name" if name == "feature" else quoted(name)
            for name in df.columns
        )
    )
