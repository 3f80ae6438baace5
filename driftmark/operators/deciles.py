"""Compute decile edges for many features and groups at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, expr, percentile_approx

from driftmark.functions.ranges import (
    SORT_LIMIT,
    log_band,
    range_aggregates,
    slice_index,
)
from driftmark.functions.values import DECILES
from driftmark.operators.lookup import Lookup
from driftmark.operators.reshape import (
    OverlappingGroups,
    unpivot_numeric,
    with_feature_names,
)

RANK_ERROR = 0.001
# Use a higher accuracy than the error bound requires, to allow for the error added by merging sketches.
SKETCH_ACCURACY = int(4 / RANK_ERROR)

# A range contains `size` of a feature's `value_count` values, from `low` to `high`. `below` counts the smaller values.
_RANGE_COLUMNS = ["band", "value_count", "below", "size", "low", "high"]

# True for the first range and for any range where the cumulative count reaches a new decile boundary.
_CONTAINS_DECILE_SQL = f"below = 0 OR {DECILES} * (below + size) DIV value_count > {DECILES} * below DIV value_count"


def compute_exact_edges(
    df: DataFrame,
    names: Sequence[str],
    keys: Sequence[str] = (),
    overlap: OverlappingGroups | None = None,
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Compute the distinct values at ranks max(1, ceil(k*N/10)), k = 0..10, for each group and numeric feature.

    Returns `keys`, `feature_name`, `value_count`, `edges` in ascending order and `below`, the number of values
    smaller than each edge.

    Avoids a full sort or shuffle of any feature. A histogram locates the up to eleven ranges containing the target
    ranks, ranges with more than `sort_limit` values are subdivided in further passes, and each remaining range is
    sorted independently. Constant ranges are never read again, so skew from a hot value adds no cost. This takes two
    scans for moderate datasets and usually three for the largest.
    """
    group_cols = [*keys, "feature"]
    values = unpivot_numeric(df, names, overlap.by if overlap else keys).withColumn(
        "band", log_band("value")
    )

    def build_range_lookup(ranges: DataFrame) -> Lookup:
        return Lookup(
            ranges.filter(_CONTAINS_DECILE_SQL),
            largest=expr("coalesce(max(if(low < high, size, 0)), 0)"),
        )

    def get_unresolved_values(ranges: Lookup) -> DataFrame:
        # With overlapping groups, the join replicates a value only for the groups that have a range containing it.
        join_keys = [name for name in (*group_cols, "band") if name in values.columns]
        in_range = ranges.join(
            values, join_keys, part=ranges.rows.filter("low < high")
        ).filter("value BETWEEN low AND high")
        return in_range.filter(overlap.belongs) if overlap else in_range

    ranges = build_range_lookup(_build_band_histogram(values, group_cols, overlap))
    while ranges.measures["largest"] > sort_limit:
        ranges = build_range_lookup(
            _refine_histogram(get_unresolved_values(ranges), group_cols).union(
                ranges.rows.filter("low = high")
            )
        )

    constant_ranges = ranges.rows.filter("low = high").select(
        *group_cols, "value_count", "low", "below"
    )
    decile_values = _values_at_deciles(get_unresolved_values(ranges), group_cols).union(
        constant_ranges
    )
    # At most eleven rows per feature remain, so all features of a group fit in one partition.
    decile_values = (
        decile_values.repartition(*keys) if keys else decile_values.repartition(1)
    )
    edges = decile_values.groupBy(*group_cols, "value_count").agg(
        expr("sort_array(collect_set(struct(value, under))) AS picks")
    )
    edges = edges.selectExpr(
        *group_cols, "value_count", "picks.value AS edges", "picks.under AS below"
    )
    return with_feature_names(edges, names)


def approximate_deciles(
    df: DataFrame, names: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Estimate deciles with a sketch in one scan, returning `keys`, `feature_name`, `value_count` and eleven `deciles`.

    The first and last are the exact minimum and maximum; the others have a relative rank error of at most `RANK_ERROR`.
    """
    inner_deciles = percentile_approx(
        "value", [k / DECILES for k in range(1, DECILES)], SKETCH_ACCURACY
    )
    deciles = concat(array(F.min("value")), inner_deciles, array(F.max("value")))
    per_feature = unpivot_numeric(df, names, keys).groupBy(*keys, "feature")
    return with_feature_names(
        per_feature.agg(count("*").alias("value_count"), deciles.alias("deciles")),
        names,
    )


def _build_band_histogram(
    values: DataFrame, group_cols: list[str], overlap: OverlappingGroups | None
) -> DataFrame:
    """Build the initial histogram, with one range per non-empty band."""
    if overlap:
        partial_aggs = overlap.assign(
            values.groupBy(*overlap.by, "feature", "band").agg(*range_aggregates())
        )
        merge_exprs = (
            F.sum("size").alias("size"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        bands = partial_aggs.groupBy(*group_cols, "band").agg(*merge_exprs)
    else:
        bands = values.groupBy(*group_cols, "band").agg(*range_aggregates())
    running_window = Window.partitionBy(*group_cols).orderBy("band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = {
        "value_count": F.sum("size").over(full_window),
        "below": F.sum("size").over(running_window) - col("size"),
    }
    return bands.withColumns(counts).select(*group_cols, *_RANGE_COLUMNS)


def _refine_histogram(values: DataFrame, group_cols: list[str]) -> DataFrame:
    """Build a finer histogram from values already joined to their range."""
    position = slice_index("value", "low", "high").alias("position")
    slices = values.groupBy(*group_cols, "band", "value_count", "below", position).agg(
        *range_aggregates()
    )
    running_count = F.sum("size").over(
        Window.partitionBy(*group_cols, "below").orderBy("position")
    )
    return slices.withColumn("below", running_count + expr("below - size")).select(
        *group_cols, *_RANGE_COLUMNS
    )


def _values_at_deciles(values: DataFrame, group_cols: list[str]) -> DataFrame:
    """Sort the values in each range and keep those at decile ranks, with the count of smaller values as `under`."""
    over_clause = f"OVER (PARTITION BY {', '.join(group_cols)}, below ORDER BY value)"
    ranked = values.selectExpr(
        *group_cols,
        "value_count",
        "value",
        f"below + rank() {over_clause} - 1 AS under",
        f"below + row_number() {over_clause} - 1 AS below",
        "1 AS size",
    )
    return ranked.filter(_CONTAINS_DECILE_SQL).drop("below", "size")
