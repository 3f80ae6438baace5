"""Classification and regression metrics for logs with `prediction` and `label` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from driftmark.functions.values import bin_name, is_finite
from driftmark.operators.binning import Bins
from driftmark.operators.reshape import with_feature_names

# Minimum number of periods, and minimum range of each series, required to report a correlation.
MIN_CORRELATED_PERIODS = 3
MIN_SPAN = 1e-9


def compute_accuracy(log: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `accuracy`, which counts missing labels as incorrect, and `labelled_accuracy`, which excludes them."""
    is_correct = col("prediction") == col("label")
    return log.groupBy(*group_cols).agg(
        count("*").alias("prediction_count"),
        count(is_correct).alias("labelled_count"),
        (count_if(is_correct) / count("*")).alias("accuracy"),
        try_divide(count_if(is_correct), count(is_correct)).alias("labelled_accuracy"),
    )


def compute_class_metrics(log: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute precision and recall for every class seen as a prediction or label, over rows that have both."""
    confusion_matrix = (
        log.filter("prediction IS NOT NULL AND label IS NOT NULL")
        .groupBy(*group_cols, "prediction", "label")
        .count()
    )
    count_cols = ["predicted_count", "actual_count", "correct_count"]
    stack_expr = "stack(2, prediction, count, 0L, if(prediction = label, count, 0L), label, 0L, count, 0L)"
    return (
        confusion_matrix.selectExpr(
            *group_cols, f"{stack_expr} AS (class_name, {', '.join(count_cols)})"
        )
        .groupBy(*group_cols, "class_name")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumn("class_precision", try_divide("correct_count", "predicted_count"))
        .withColumn("class_recall", try_divide("correct_count", "actual_count"))
    )


def compare_error_to_baseline(baseline: DataFrame, log: DataFrame) -> DataFrame:
    """Compute each agent's mean absolute error per period and on its baseline. NaN and infinities propagate."""
    error = _absolute_error()
    period_errors = log.groupBy("agent_name", "metric_time").agg(
        count("*").alias("prediction_count"),
        count(error).alias("labelled_count"),
        avg(error).alias("mae"),
    )
    baseline_errors = baseline.groupBy(col("agent_name").alias("baseline_agent")).agg(
        avg(error).alias("baseline_mae")
    )
    return period_errors.join(
        baseline_errors, expr("agent_name <=> baseline_agent"), "left"
    ).drop("baseline_agent")


def compute_error_by_bin(
    baseline: DataFrame, log: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Compute the log and baseline mean absolute error in each baseline bucket of each numeric feature."""
    bins = Bins.exact(baseline, names)

    def bin_errors(df: DataFrame, side: str) -> DataFrame:
        errors = df.filter(_has_finite_prediction_and_label()).withColumns(
            {"_error": _absolute_error(), "_side": lit(side)}
        )
        return bins.binned_values(errors, ["_side", "_error"])

    def error_aggregates(side: str) -> list[Column]:
        error = when(col("_side") == side, col("_error"))
        return [count(error).alias(f"{side}_count"), avg(error).alias(f"{side}_mae")]

    binned = bin_errors(log, "log").unionByName(bin_errors(baseline, "baseline"))
    errors = binned.groupBy("feature", "bin").agg(
        *error_aggregates("log"), *error_aggregates("baseline")
    )
    return (
        with_feature_names(errors, names)
        .withColumn("bin", bin_name("bin"))
        .withColumnRenamed("bin", "bucket")
    )


def correlate_drift_with_error(
    scores: DataFrame, log: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the Pearson correlation across periods between each feature's `psi` and the mean absolute error."""
    errors = (
        log.filter(_has_finite_prediction_and_label())
        .groupBy(*keys, "metric_time")
        .agg(avg(_absolute_error()).alias("error"))
    )
    has_variation = [
        F.max(series) - F.min(series) >= MIN_SPAN for series in ("psi", "error")
    ]
    # The built-in `corr` fails on a constant series in ANSI mode.
    pearson = try_divide(
        covar_pop("psi", "error"), stddev_pop("psi") * stddev_pop("error")
    )
    correlation = when(
        (count("*") >= MIN_CORRELATED_PERIODS) & has_variation[0] & has_variation[1],
        pearson,
    )
    by_feature = scores.join(errors, [*keys, "metric_time"]).groupBy(
        *keys, "feature_name"
    )
    return by_feature.agg(
        count("*").alias("day_count"), correlation.alias("correlation")
    )


def _absolute_error() -> Column:
    return F.abs(col("prediction") - col("label"))


def _has_finite_prediction_and_label() -> Column:
    return is_finite(col("prediction")) & is_finite(col("label"))
