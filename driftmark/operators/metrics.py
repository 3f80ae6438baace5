"""The two outputs of a monitoring run: drift per feature, and metrics with a status per period."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_list,
    inline,
    struct,
    when,
)

from driftmark.functions.scores import CRITICAL, WARNING, threshold_status, worst_status
from driftmark.operators.psi import with_drift_status
from driftmark.operators.reshape import union_all
from driftmark.operators.traffic import ANSWER_METRIC, METRICS, PERFORMANCE_METRICS
from driftmark.settings import Thresholds
from driftmark.sources.scratch import checkpoint

PERIOD_KEY = ["model_name", "metric_time"]
DETAIL_COLUMNS = [*PERIOD_KEY, "feature_name", "feature_type", "psi", "drift_status"]

# Feature type for model output. It appears in the detail table but does not affect a period's status.
PREDICTION = "prediction"


@dataclass(frozen=True)
class MonitorResult:
    """Output rows for the feature detail table and the metrics table."""

    detail: DataFrame
    metrics: DataFrame

    @classmethod
    def combined(cls, results: Sequence[MonitorResult]) -> MonitorResult:
        """Union the results of multiple monitors."""
        return cls(
            union_all(result.detail for result in results),
            union_all(result.metrics for result in results),
        )


def feature_detail(scores: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Convert drift scores to the schema of the feature detail table."""
    return with_drift_status(scores, thresholds).select(
        *DETAIL_COLUMNS, *_existing_columns(scores, "ks", "last_run")
    )


def build_monitor_result(
    scores: DataFrame,
    traffic: DataFrame,
    thresholds: Thresholds,
    extra_cols: Sequence[str] = (),
) -> MonitorResult:
    """Join drift scores with the output of `compute_traffic_means` by model and period, and assign statuses.

    Both outputs come from one checkpoint, so they are consistent and all expensive work finishes before either
    table is written. Thresholds and `extra_cols` may reference columns of `traffic`.
    """
    input_psi = when(col("feature_type") != PREDICTION, col("psi"))
    feature_score = struct(
        "feature_name", "feature_type", "psi", *_existing_columns(scores, "ks")
    )
    drift = scores.groupBy(*PERIOD_KEY).agg(
        avg(input_psi).alias("avg_feature_psi"),
        F.max(input_psi).alias("max_feature_psi"),
        collect_list(feature_score).alias("per_feature"),
    )
    # Every period with a drift score has traffic, so the left join drops no scores.
    periods = checkpoint(traffic.join(drift, PERIOD_KEY, "left"))

    def drift_status(psi: Column) -> Column:
        return threshold_status(psi, thresholds.psi_warn, thresholds.psi_crit)

    def count_features_with_status(status: str) -> Column:
        matching_features = F.filter(
            "per_feature",
            lambda f: (f.feature_type != PREDICTION) & (drift_status(f.psi) == status),
        )
        count = when(col("max_feature_psi").isNotNull(), array_size(matching_features))
        return count.cast("long").alias(f"{status}_feature_count")

    quality_status = threshold_status(
        col("hallucination_rate_proxy"),
        thresholds.hallucination_warn,
        thresholds.hallucination_crit,
    )
    metrics = periods.select(
        *PERIOD_KEY,
        worst_status(drift_status(col("max_feature_psi")), quality_status).alias(
            "overall_status"
        ),
        "avg_feature_psi",
        "max_feature_psi",
        count_features_with_status(CRITICAL),
        count_features_with_status(WARNING),
        "request_count",
        col("request_count").alias("prediction_count"),
        *METRICS,
        *_existing_columns(traffic, ANSWER_METRIC),
        *extra_cols,
    )
    return MonitorResult(
        feature_detail(periods.select("*", inline("per_feature")), thresholds), metrics
    )


def drop_unused_metrics(metrics: DataFrame, *model_types: str) -> DataFrame:
    """Drop the accuracy and error columns that none of the given model types populates."""
    return metrics.drop(
        *(
            metric
            for model_type, metric in PERFORMANCE_METRICS.items()
            if model_type not in model_types
        )
    )


def _existing_columns(df: DataFrame, *names: str) -> list[str]:
    return [name for name in names if name in df.columns]
