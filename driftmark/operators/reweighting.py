"""Estimate expected accuracy under covariate shift, where only the feature distribution changes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, timestamp_seconds, unix_seconds

from driftmark.operators.binning import Bins
from driftmark.operators.lookup import Lookup
from driftmark.operators.reshape import categories
from driftmark.settings import Features
from driftmark.sources.scratch import checkpoint

# Maximum number of cells (bucket combinations) to fit in a single task.
TASK_CELL_LIMIT = 500_000


def reweighted_accuracy(
    baseline: DataFrame,
    log: DataFrame,
    features: Features,
    sweeps: int = 20,
    task_cell_limit: int = TASK_CELL_LIMIT,
) -> DataFrame:
    """Compute the labelled baseline's accuracy, reweighted to match the feature distribution of each `metric_time`.

    Weights come from iterative proportional fitting: each sweep scales them to the period's marginal bucket counts,
    one feature at a time, categorical features first. Rows with the same buckets share a weight, so the fit runs on
    aggregated cells. Up to `task_cell_limit` cells, each period is fitted in one task; otherwise every step is a Spark job.
    """
    axis_cols = [
        f"axis_{i}" for i in range(len(features.categorical) + len(features.numeric))
    ]
    baseline_cells, log_cells = _cells(baseline, log, features, axis_cols)
    targets = {
        axis: log_cells.groupBy("metric_time", axis).agg(
            F.sum("size").alias(f"{axis}_target")
        )
        for axis in axis_cols
    }
    # An inner join is safe: cells whose first-feature bucket is absent from a period get zero weight in the first step.
    weighted_df = Lookup(targets[axis_cols[0]]).join(
        baseline_cells.withColumn("weight", col("size").cast("double")), axis_cols[:1]
    )
    for axis in axis_cols[1:]:
        weighted_df = (
            Lookup(targets[axis])
            .join(weighted_df, ["metric_time", axis], "left")
            .fillna({f"{axis}_target": 0})
        )

    fit = (
        _fit_per_period if baseline_cells.count() <= task_cell_limit else _fit_by_joins
    )
    request_counts = log_cells.groupBy("metric_time").agg(
        F.sum("size").alias("request_count")
    )
    return request_counts.join(
        fit(weighted_df, axis_cols, sweeps), "metric_time", "left"
    )


def _cells(
    baseline: DataFrame, log: DataFrame, features: Features, axis_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return row counts per bucket combination for the labelled baseline (with accuracy) and the log (per period)."""
    labelled_df = baseline.where("label IS NOT NULL").withColumn(
        "_correct", expr("double(prediction <=> label)")
    )
    combined_df = labelled_df.unionByName(log, allowMissingColumns=True)
    if features.numeric:
        combined_df = Bins.exact(baseline, features.numeric).with_buckets(combined_df)
    binned_features = Features(
        categorical=[f"{name}_bucket" for name in features.numeric]
    )
    buckets = [*categories(features).values(), *categories(binned_features).values()]
    grouped = combined_df.groupBy(
        "metric_time", *(bucket.alias(axis) for bucket, axis in zip(buckets, axis_cols))
    )
    counts = checkpoint(
        grouped.agg(count("*").alias("size"), avg("_correct").alias("accuracy"))
    )
    return counts.where("accuracy IS NOT NULL").drop("metric_time"), counts.where(
        "accuracy IS NULL"
    )


def _fit_per_period(
    weighted_df: DataFrame, axis_cols: Sequence[str], sweeps: int
) -> DataFrame:
    def fit_period(cells: pd.DataFrame) -> pd.DataFrame:
        weights = cells["weight"].to_numpy()
        marginals = [
            (pd.factorize(cells[axis])[0], cells[f"{axis}_target"].to_numpy())
            for axis in axis_cols
        ]
        for bucket_ids, target in marginals * sweeps:
            bucket_totals = np.bincount(bucket_ids, weights)[bucket_ids]
            weights = (
                np.divide(
                    weights,
                    bucket_totals,
                    out=np.zeros_like(weights),
                    where=bucket_totals > 0,
                )
                * target
            )
        expected_accuracy = (
            np.average(cells["accuracy"], weights=weights) if weights.any() else None
        )
        return pd.DataFrame(
            {"period": cells["period"].iloc[:1], "expected_accuracy": expected_accuracy}
        )

    by_period = (
        weighted_df.withColumn("period", unix_seconds("metric_time"))
        .drop("metric_time")
        .groupBy("period")
    )
    fitted_df = by_period.applyInPandas(
        fit_period, "period bigint, expected_accuracy double"
    )
    return fitted_df.select(
        timestamp_seconds("period").alias("metric_time"), "expected_accuracy"
    )


def _fit_by_joins(
    weighted_df: DataFrame, axis_cols: Sequence[str], sweeps: int
) -> DataFrame:
    for _ in range(sweeps):
        weighted_df = checkpoint(weighted_df)
        for axis in axis_cols:
            bucket_totals = Lookup(
                weighted_df.groupBy("metric_time", axis).agg(
                    F.sum("weight").alias("held")
                )
            )
            scaled_weight = expr(f"if(held > 0, weight / held * {axis}_target, 0D)")
            weighted_df = (
                bucket_totals.join(weighted_df, ["metric_time", axis])
                .withColumn("weight", scaled_weight)
                .drop("held")
            )
    expected_accuracy = expr(
        "try_divide(sum(weight * accuracy), sum(weight)) AS expected_accuracy"
    )
    return weighted_df.groupBy("metric_time").agg(expected_accuracy)
