"""Helpers for converting raw feature values to numbers, categories and buckets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnan, lit, when
from pyspark.sql.types import DataType, StringType

DECILES = 10
OUT_OF_RANGE_BUCKET = "unknown"

# Matches numeric strings: ASCII digits with an optional sign, decimal point and exponent.
_NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def quoted(name: str) -> str:
    """Quote `name` as a single SQL identifier, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Return the top-level column with this exact name."""
    return expr(quoted(name))


def temp_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def doubles(values: Iterable[float] | None) -> Column:
    """Build a constant array of one or more doubles, or null. It is sent to the JVM as one string regardless of size."""
    csv_literal = (
        "string(NULL)"
        if values is None
        else literal(",".join(repr(float(value)) for value in values))
    )
    return expr(f"cast(split({csv_literal}, ',') AS array<double>)")


def as_number(value: Column, data_type: DataType) -> Column:
    """Cast a value to double. Non-numeric strings become null instead of failing the job."""
    if isinstance(data_type, StringType):
        return when(value.rlike(_NUMBER_PATTERN), value.try_cast("double"))
    return value.cast("double")


def as_category(value: Column, null_label: str) -> Column:
    """Cast a value to string without normalising it, replacing nulls with `null_label`."""
    return coalesce(value.cast("string"), lit(null_label))


def is_missing_number(value: Column) -> Column:
    """Check whether a double is null or NaN. Infinities do not count as missing."""
    return value.isNull() | isnan(value)


def is_finite(value: Column) -> Column:
    """Check whether a double is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < float("inf")


def bin_number(value_col: str, edges_col: str) -> Column:
    """Return the 1-based bin number of `value_col`, given ascending decile edges in the array column `edges_col`.

    Each bin includes its lower edge, and the last also includes its upper edge. Out-of-range values get 0.
    The comparisons are unrolled because higher-order array functions do not support codegen.
    """
    value_col, edges_col = quoted(value_col), quoted(edges_col)
    when_clauses = " ".join(
        f"WHEN {value_col} < get({edges_col}, {index}) THEN {index}"
        for index in range(DECILES)
    )
    return expr(
        f"CASE {when_clauses} WHEN {value_col} <= element_at({edges_col}, -1) THEN size({edges_col}) - 1 ELSE 0 END"
    )


def bin_name(bin_col: str) -> Column:
    """Map the bin numbers in `bin_col` to bucket names: 'bin_1' and up, or 'unknown' for out-of-range values."""
    bin_col = quoted(bin_col)
    return expr(
        f"if({bin_col} > 0, concat('bin_', string({bin_col})), '{OUT_OF_RANGE_BUCKET}')"
    )
