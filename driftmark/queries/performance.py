"""Classification accuracy and regression error queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftmark.operators import performance, reweighting
from driftmark.operators.feedback import (
    apply_labels,
    get_latest_labels,
    with_label_origin,
)
from driftmark.operators.profile import BaselineProfile
from driftmark.operators.reshape import named_agents, with_period
from driftmark.queries.standard import (
    AGENT_PERIOD,
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    REGRESSOR_FEATURES,
    load_baseline_and_log,
)
from driftmark.settings import CLASSIFICATION, REGRESSION, Features
from driftmark.sources.tables import load


def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's daily accuracy, both counting unlabelled rows as incorrect and excluding them."""
    return performance.compute_accuracy(
        with_period(load(spark, data_dir, "classifier_log")), AGENT_PERIOD
    )


def restated_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each classifier's daily accuracy after applying late-arriving labels to its log."""
    log = with_label_origin(with_period(load(spark, data_dir, "classifier_log")))
    return performance.compute_accuracy(
        apply_labels(log, get_latest_labels(load(spark, data_dir, "late_labels"))),
        AGENT_PERIOD,
    )


def per_class_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily precision and recall per classifier and class, to find which class caused a drop in accuracy."""
    return performance.compute_class_metrics(
        with_period(load(spark, data_dir, "classifier_log")), AGENT_PERIOD
    )


def regression_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each regressor's daily mean absolute error with its baseline error."""
    baseline, log = load_baseline_and_log(spark, data_dir, REGRESSION)
    return performance.compare_error_to_baseline(baseline, with_period(log))


def error_by_feature_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression error per baseline bucket to show whether traffic has shifted to high-error buckets."""
    return performance.compute_error_by_bin(
        *load_baseline_and_log(spark, data_dir, REGRESSION), NUMERIC_FEATURES
    )


def drift_error_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each regressor's daily error with each feature's PSI to distinguish harmful from benign drift."""
    baseline, log = map(
        named_agents, load_baseline_and_log(spark, data_dir, REGRESSION)
    )
    log = with_period(log)
    scores = BaselineProfile.build(
        baseline, Features(REGRESSOR_FEATURES), ["agent_name"]
    ).score(log)
    return performance.correlate_drift_with_error(scores, log, ["agent_name"])


def reweighted_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily classifier accuracy under covariate shift in zone, plan and risk signal alone."""
    baseline, log = load_baseline_and_log(spark, data_dir, CLASSIFICATION)
    return reweighting.reweighted_accuracy(
        baseline, with_period(log), Features(["feature_2"], CATEGORICAL_FEATURES)
    )
