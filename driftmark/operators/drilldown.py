"""Drill down into each period's traffic to find the slice where ungrounded responses are concentrated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, get, lit, posexplode, struct

from driftmark.operators.lookup import Lookup
from driftmark.operators.quality import grounding_counts
from driftmark.operators.reshape import union_all
from driftmark.sources.scratch import checkpoint


def find_worst_slices(log: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return drill-down steps per `metric_time`, each filtering on the dimension value with the most excess ungrounded rows.

    A value's excess is its ungrounded count minus the count expected at the current slice's rate. The search continues
    while any excess is positive. Ties are broken by dimension order, then by lowest value. The text is scanned once;
    each step uses counts pre-aggregated by dimension combination and processes all periods together.
    """
    values = array(*(col(name).cast("string") for name in dimensions)).alias("values")
    counts = grounding_counts(log, ["metric_time", *dimensions])
    cells = checkpoint(
        counts.select("metric_time", values, "request_count", "ungrounded_count")
    )
    totals = F.sum("request_count").alias("slice_requests"), F.sum(
        "ungrounded_count"
    ).alias("slice_ungrounded")
    current_slice = Lookup(cells.groupBy("metric_time").agg(*totals)).join(
        cells, ["metric_time"]
    )

    steps = []
    for step in range(1, len(dimensions) + 1):
        best_splits = Lookup(_select_best_splits(current_slice), periods=count("*"))
        steps.append(best_splits.rows.withColumn("step", lit(step)))
        if step == len(dimensions) or not best_splits.measures["periods"]:
            break
        next_slice = best_splits.join(
            current_slice.select(cells.columns), ["metric_time"]
        ).filter("values[dimension] = value")
        current_slice = checkpoint(next_slice.drop("dimension", "value"))

    return union_all(steps).select(
        "metric_time",
        "step",
        get(lit(list(dimensions)), "dimension").alias("column_name"),
        col("value").alias("column_value"),
        col("slice_requests").alias("request_count"),
        col("slice_ungrounded").alias("ungrounded_count"),
    )


def _select_best_splits(cells: DataFrame) -> DataFrame:
    """Select the best `dimension` and `value` for each period, with the counts of the resulting slice.

    A dimension that has already been filtered on has an excess of exactly zero, so it is never selected again.
    """
    candidates = (
        cells.select("*", posexplode("values").alias("dimension", "value"))
        .filter("value IS NOT NULL")
        .groupBy(
            "metric_time", "slice_requests", "slice_ungrounded", "dimension", "value"
        )
        .agg(
            F.sum("request_count").alias("requests"),
            F.sum("ungrounded_count").alias("ungrounded"),
        )
    )
    # Scaling the excess by the slice's row count gives an integer, which decimals represent exactly for any row count.
    scaled_excess = expr(
        "cast(ungrounded AS decimal(18, 0)) * slice_requests - cast(requests AS decimal(18, 0)) * slice_ungrounded"
    )
    best = F.min(
        struct(-scaled_excess, "dimension", "value", "requests", "ungrounded")
    ).alias("best")
    best_splits = candidates.filter(scaled_excess > 0).groupBy("metric_time").agg(best)
    slice_counts = (
        "best.requests AS slice_requests",
        "best.ungrounded AS slice_ungrounded",
    )
    return best_splits.selectExpr(
        "metric_time", "best.dimension", "best.value", *slice_counts
    )
