"""Feature and prediction drift queries that compare full logs against full baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftmark.operators import psi
from driftmark.operators.binning import Bins
from driftmark.operators.ks import ks_distance
from driftmark.operators.noise import with_noise_floor
from driftmark.operators.profile import BaselineProfile
from driftmark.operators.reshape import named_agents, with_period
from driftmark.plans.monitor import Monitor
from driftmark.queries.standard import (
    ACCOUNT,
    AGENT_PERIOD,
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    REGRESSOR_FEATURES,
    load_baseline_and_log,
    standard_settings,
)
from driftmark.settings import (
    CLASSIFICATION,
    LLM_AGENT,
    REGRESSION,
    Features,
    Thresholds,
)

_NUMERIC = Features(numeric=NUMERIC_FEATURES)
_CATEGORICAL = Features(categorical=CATEGORICAL_FEATURES)
_WIDE = Features(
    [f"feature_{n}" for n in range(1, 25)], [f"feature_cat_{n}" for n in range(1, 5)]
)

_FEATURE_PERIOD = ["metric_time", "feature_name"]

# Just below the 0.01 error bound of the approximate KS distance.
_KS_TOLERANCE = 0.0099


def numeric_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily PSI of each numeric agent feature using baseline decile buckets."""
    return _pooled_scores(spark, data_dir, _NUMERIC).select(
        *_FEATURE_PERIOD, "value_count", "psi"
    )


def categorical_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily PSI of each categorical agent feature."""
    return _pooled_scores(spark, data_dir, _CATEGORICAL).select(
        *_FEATURE_PERIOD, "value_count", "psi"
    )


def high_cardinality_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly PSI of the calling account feature, with counts of new and absent accounts."""
    return _pooled_scores(
        spark, data_dir, Features(categorical=[ACCOUNT]), grain="hour"
    ).selectExpr(
        "metric_time",
        "value_count AS request_count",
        "bucket_count AS category_count",
        "new_buckets AS new_categories",
        "absent_buckets AS absent_categories",
        "psi",
    )


def wide_feature_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily drift for all 28 regressor features in a few shared scans, regardless of column type."""
    scores = _pooled_scores(spark, data_dir, _WIDE, REGRESSION)
    return psi.with_drift_status(scores.select(*_FEATURE_PERIOD, "feature_type", "psi"))


def numeric_psi_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numeric drift for the daily agent run using approximate bin edges, and include the edges."""
    monitor = Monitor(spark, standard_settings(spark, data_dir))
    profile = BaselineProfile.build(monitor.baseline(), _NUMERIC, approximate=True)
    scores = profile.bins.with_edges(profile.score(monitor.log()))
    return psi.with_drift_status(
        scores.select(*_FEATURE_PERIOD, "edges", "value_count", "psi")
    )


def numeric_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every agent request to a baseline bucket for each numeric feature."""
    baseline, log = load_baseline_and_log(spark, data_dir)
    binned_log = Bins.exact(baseline, NUMERIC_FEATURES).with_buckets(log)
    return binned_log.select(
        "request_id", "event_ts", *(f"{name}_bucket" for name in NUMERIC_FEATURES)
    )


def numeric_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily histograms of the numeric agent features with the baseline."""
    return _compare_shares_to_baseline(spark, data_dir, _NUMERIC)


def categorical_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily category frequencies with the baseline to identify new and absent categories."""
    return _compare_shares_to_baseline(spark, data_dir, _CATEGORICAL)


def psi_top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three buckets by PSI contribution for each feature and day with a drift warning."""
    top_buckets = psi.top_contributors(
        _daily_shares(spark, data_dir, FEATURES), ["feature_name"], Thresholds.psi_warn
    )
    return top_buckets.select(
        *_FEATURE_PERIOD,
        "place",
        "bucket",
        "day_share",
        "baseline_share",
        "contribution",
        "psi",
    )


def day_over_day_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier feature's PSI against the previous day to distinguish sudden from gradual drift."""
    baseline, log = load_baseline_and_log(spark, data_dir, CLASSIFICATION)
    profile = BaselineProfile.build(baseline, FEATURES)
    daily_shares = profile.shares(profile.count(with_period(log)))
    return psi.compute_day_over_day_psi(daily_shares, profile.feature_key).select(
        *_FEATURE_PERIOD, "psi"
    )


def psi_noise_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly numeric PSI with expected sampling noise to avoid false alerts in low-volume hours."""
    baseline, log = load_baseline_and_log(spark, data_dir)
    profile = BaselineProfile.build(baseline, _NUMERIC)
    scores = with_noise_floor(profile.score(with_period(log, "hour")), profile)
    return scores.select(
        *_FEATURE_PERIOD, "value_count", "psi", "noise_psi", "above_noise"
    )


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact daily Kolmogorov-Smirnov distance from the baseline for each numeric agent feature."""
    baseline, log = load_baseline_and_log(spark, data_dir)
    return ks_distance(baseline, with_period(log), NUMERIC_FEATURES)


def ks_statistic_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each regressor feature's Kolmogorov-Smirnov distance to within 0.01, skipping most refinement."""
    baseline, log = load_baseline_and_log(spark, data_dir, REGRESSION)
    return ks_distance(baseline, with_period(log), REGRESSOR_FEATURES, _KS_TOLERANCE)


def prediction_drift_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily PSI of each classifier's predicted classes against its own baseline."""
    scores = _per_agent_scores(
        spark, data_dir, Features(categorical=["prediction"]), CLASSIFICATION
    )
    return scores.withColumnRenamed("value_count", "prediction_count")


def prediction_drift_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily PSI of each regressor's predicted values against its own baseline."""
    return _per_agent_scores(
        spark, data_dir, Features(numeric=["prediction"]), REGRESSION
    )


def _pooled_scores(
    spark: SparkSession,
    data_dir: str,
    features: Features,
    model_type: str = LLM_AGENT,
    grain: str = "day",
) -> DataFrame:
    baseline, log = load_baseline_and_log(spark, data_dir, model_type)
    return BaselineProfile.build(baseline, features).score(with_period(log, grain))


def _per_agent_scores(
    spark: SparkSession, data_dir: str, features: Features, model_type: str
) -> DataFrame:
    baseline, log = map(
        named_agents, load_baseline_and_log(spark, data_dir, model_type)
    )
    scores = BaselineProfile.build(baseline, features, ["agent_name"]).score(
        with_period(log)
    )
    return psi.with_drift_status(scores.select(*AGENT_PERIOD, "value_count", "psi"))


def _compare_shares_to_baseline(
    spark: SparkSession, data_dir: str, features: Features
) -> DataFrame:
    return psi.side_by_side(_daily_shares(spark, data_dir, features), ["feature_name"])


def _daily_shares(spark: SparkSession, data_dir: str, features: Features) -> DataFrame:
    baseline, log = load_baseline_and_log(spark, data_dir)
    profile = BaselineProfile.build(baseline, features)
    return profile.shares(profile.count(with_period(log)), profile.buckets)
