"""Queries for baselines and gaps in monitoring coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftmark.operators import binning, coverage
from driftmark.operators.profile import BaselineProfile
from driftmark.operators.reshape import named_agents, with_period
from driftmark.plans.baselines import freeze_profile, refresh_baseline
from driftmark.queries.standard import (
    ACCOUNT,
    AGENT_PERIOD,
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    REGRESSOR_FEATURES,
    RUN_DATE,
    load_baseline_and_log,
    standard_settings,
)
from driftmark.settings import Features, MonitorSettings
from driftmark.sources.store import Store
from driftmark.sources.tables import load


def baseline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist each agent's baseline profile as a table of bucket edges and shares."""
    baseline = named_agents(load(spark, data_dir, "agent_baseline"))
    return freeze_profile(
        Store.scratch(spark, "profile"),
        BaselineProfile.build(baseline, FEATURES, ["agent_name"]),
    )


def baseline_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a refreshed agent baseline, dropping expired rows and adding the days with normal status."""
    refreshed = refresh_baseline(spark, standard_settings(spark, data_dir))
    return refreshed.select("origin", "request_id", "event_ts", "agent_name")


def decile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact decile edges of the regressors' baseline features."""
    return binning.list_exact_edges(
        load(spark, data_dir, "regressor_baseline"), REGRESSOR_FEATURES
    )


def decile_edges_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the deciles of the regressors' baseline features in one scan, within a rank error of 0.001."""
    return binning.list_approximate_deciles(
        load(spark, data_dir, "regressor_baseline"), REGRESSOR_FEATURES
    )


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each agent's rows in the default lookback windows and flag agents that would have no baseline."""
    lookbacks = (
        MonitorSettings.baseline_lookback_days,
        MonitorSettings.scoring_lookback_days,
    )
    return coverage.lookback_coverage(
        *load_baseline_and_log(spark, data_dir), RUN_DATE, *lookbacks
    )


def skipped_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the numeric features that get no drift score because the agent's baseline yields too few bucket edges."""
    return coverage.skipped_features(
        *load_baseline_and_log(spark, data_dir), NUMERIC_FEATURES
    )


def feature_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's daily and baseline missing-value rates, which numeric drift scores do not capture."""
    baseline, log = load_baseline_and_log(spark, data_dir)
    features = Features(NUMERIC_FEATURES, [*CATEGORICAL_FEATURES, ACCOUNT])
    return coverage.missing_rates(baseline, with_period(log), features)


def traffic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which an agent logged no requests, which have no row in the metrics table."""
    return coverage.traffic_gaps(load(spark, data_dir, "agent_log"))


def traffic_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each agent's daily distinct account count and median and tail response lengths."""
    return coverage.traffic_profile(
        with_period(load(spark, data_dir, "agent_log")), AGENT_PERIOD, ACCOUNT
    )
