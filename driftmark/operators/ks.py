"""The two-sample Kolmogorov-Smirnov distance between each period and the baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from driftmark.functions.ranges import SLICES, log_band, range_aggregates, slice_index
from driftmark.operators.lookup import Lookup
from driftmark.operators.reshape import unpivot_numeric, union_all, with_feature_names

# Few ranges are pruned when a period resembles its baseline, so slicing pays off well before one is too large to sort.
OPEN_RANGE_LIMIT = 50_000

# A few hundred values per slice is enough to prune nearly all slices while keeping the histogram small.
_SLICE_COUNT_SQL = f"least(64 + size DIV 256, {SLICES})"

# A sample ID is the period start in epoch seconds; the baseline uses a sentinel outside the timestamp range.
_BASELINE_SAMPLE_ID = -(1 << 62)
_BASELINE_SIZE_SQL = f"if(_sample = {_BASELINE_SAMPLE_ID}, size, 0)"

# Columns that subranges inherit from their parent range.
_INHERITED_COLUMNS = ["value_count", "baseline_count", "below", "baseline_below", "ks"]


def ks_distance(
    baseline: DataFrame,
    log: DataFrame,
    names: Sequence[str],
    tolerance: float = 0.0,
    sort_limit: int = OPEN_RANGE_LIMIT,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the maximum distance between the empirical CDFs of each `metric_time` of a log and its baseline.

    Returns `metric_time`, `keys`, `feature_name`, `value_count`, `baseline_count` and `ks` wherever both sides have
    a value. `ks` is exact, or underestimated by at most `tolerance`. `keys` distinguish multiple baselines.

    Uses branch and bound: a histogram gives the exact distance at each range's boundaries and an upper bound inside
    it. Only open ranges, whose bound exceeds the current maximum, are rescanned: in slices while any has more than
    `sort_limit` values, then by distinct value. The baseline is never replicated per period.
    """
    group_cols = [*keys, "feature"]
    id_cols = [*keys, "_sample"]
    log_values = unpivot_numeric(
        log.withColumn("_sample", unix_seconds("metric_time")), names, id_cols
    )
    baseline_values = unpivot_numeric(
        baseline.withColumn("_sample", lit(_BASELINE_SAMPLE_ID)), names, id_cols
    )
    values = log_values.union(baseline_values).withColumn("band", log_band("value"))

    ranges = _prune_ranges(
        _compute_ks_bounds(_build_band_histogram(values, group_cols), group_cols),
        group_cols,
        tolerance,
    )
    candidates = [ranges.rows]
    while ranges.measures["largest"] > sort_limit:
        slices = _refine_histogram(
            values,
            ranges,
            group_cols,
            slice_index("value", "low", "high", _SLICE_COUNT_SQL),
        )
        ranges = _prune_ranges(
            _compute_ks_bounds(slices, group_cols), group_cols, tolerance
        )
        candidates.append(ranges.rows)
    if ranges.measures["largest"] > 0:
        candidates.append(
            _compute_ks_bounds(
                _refine_histogram(values, ranges, group_cols, col("value")), group_cols
            )
        )

    sample_cols = [
        timestamp_seconds("_sample").alias("metric_time"),
        *group_cols,
        "value_count",
        "baseline_count",
    ]
    return with_feature_names(
        union_all(candidates).groupBy(*sample_cols).agg(F.max("ks").alias("ks")), names
    )


def _build_band_histogram(values: DataFrame, group_cols: list[str]) -> DataFrame:
    """Build the initial histogram, treating each band as a subrange of one root range that covers all values."""
    feature_key = ", ".join(group_cols)
    bands = values.groupBy(*group_cols, "band", "_sample").agg(*range_aggregates())
    histogram = bands.selectExpr(
        "*",
        f"sum({_BASELINE_SIZE_SQL}) OVER (PARTITION BY {feature_key}) AS baseline_count",
        f"sum(size) OVER (PARTITION BY {feature_key}, _sample) AS value_count",
        "band AS position",
        "0D AS parent",
        "0 AS below",
        "0 AS baseline_below",
        "0D AS ks",
    )
    return histogram.filter("baseline_count > 0")


def _refine_histogram(
    values: DataFrame, ranges: Lookup, group_cols: list[str], position: Column
) -> DataFrame:
    """Build a histogram by `position` within each open range, for the baseline and the periods where it is open."""
    range_cols = [*group_cols, "band", "low", "high", "size"]
    period_ranges = ranges.rows.filter("is_open").select(
        *range_cols, "_sample", *_INHERITED_COLUMNS
    )
    open_ranges = union_all(
        [
            period_ranges,
            period_ranges.select(*range_cols)
            .distinct()
            .withColumn("_sample", lit(_BASELINE_SAMPLE_ID)),
        ]
    )
    values_in_range = ranges.join(
        values, [*group_cols, "band", "_sample"], part=open_ranges
    ).filter("value BETWEEN low AND high")
    subrange_cols = [col("low").alias("parent"), position.alias("position")]
    return values_in_range.groupBy(
        *group_cols, "band", "_sample", *subrange_cols, *_INHERITED_COLUMNS
    ).agg(*range_aggregates())


def _compute_ks_bounds(histogram: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute the lower bound `ks` from each subrange's boundaries and the upper bound `ceiling` inside it.

    Subranges with no values for a period can be skipped: the CDF difference is monotonic there, so it peaks at
    the boundary of an adjacent subrange.
    """
    parent_key = ", ".join([*group_cols, "parent"])
    running_window = f"OVER (PARTITION BY {parent_key} ORDER BY position)"
    sample_running_window = (
        f"OVER (PARTITION BY {parent_key}, _sample ORDER BY position)"
    )
    subrange_window = f"OVER (PARTITION BY {parent_key}, position)"
    cumulative_counts = histogram.selectExpr(
        *group_cols,
        "band",
        "_sample",
        "value_count",
        "baseline_count",
        "ks",
        f"min(low) {subrange_window} AS low",
        f"max(high) {subrange_window} AS high",
        f"sum(size) {subrange_window} AS size",
        f"below + sum(size) {sample_running_window} AS through",
        f"below + sum(size) {sample_running_window} - size AS below",
        f"baseline_below + sum({_BASELINE_SIZE_SQL}) {running_window} AS baseline_through",
        f"baseline_below + sum({_BASELINE_SIZE_SQL}) {running_window} - sum({_BASELINE_SIZE_SQL}) {subrange_window} AS baseline_below",
    )

    def cdf_distance(count_col: str, baseline_col: str) -> Column:
        return expr(f"abs({count_col} / value_count - {baseline_col} / baseline_count)")

    return cumulative_counts.filter(f"_sample <> {_BASELINE_SAMPLE_ID}").withColumns(
        {
            "ks": greatest(
                "ks",
                cdf_distance("below", "baseline_below"),
                cdf_distance("through", "baseline_through"),
            ),
            "ceiling": greatest(
                cdf_distance("through", "baseline_below"),
                cdf_distance("below", "baseline_through"),
            ),
        }
    )


def _prune_ranges(bounds: DataFrame, group_cols: list[str], tolerance: float) -> Lookup:
    """Keep the ranges with a period's current maximum distance and the open ranges that could exceed it."""
    bounds_with_max = bounds.selectExpr(
        "*", f"max(ks) OVER (PARTITION BY {', '.join(group_cols)}, _sample) AS best"
    )
    is_open = (col("low") < col("high")) & (col("ceiling") > col("best") + tolerance)
    candidates = (
        bounds_with_max.withColumn("is_open", is_open)
        .filter("is_open OR ks = best")
        .withColumn("ks", col("best"))
    )
    candidates = candidates.select(
        *group_cols,
        "band",
        "_sample",
        "low",
        "high",
        "size",
        "is_open",
        *_INHERITED_COLUMNS,
    )
    return Lookup(candidates, largest=expr("coalesce(max(if(is_open, size, 0)), 0)"))
