"""Shared settings for the built-in jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from driftmark.settings import (
    CLASSIFICATION,
    LLM_AGENT,
    REGRESSION,
    Features,
    FleetSettings,
    MonitorSettings,
    Source,
)
from driftmark.sources.store import scratch_output
from driftmark.sources.tables import load, repartition_if_small, table_path

RUN_DATE = date(2025, 3, 31)
EARLIER_RUN_DATE = date(2025, 3, 28)

NUMERIC_FEATURES = ("feature_1", "feature_2", "feature_3")
CATEGORICAL_FEATURES = ("feature_cat_1", "feature_cat_2")
FEATURES = Features(NUMERIC_FEATURES, CATEGORICAL_FEATURES)

# The caller's account column in the agent tables, and the double-typed features in the regressor tables.
ACCOUNT = "feature_cat_3"
REGRESSOR_FEATURES = tuple(f"feature_{i}" for i in range(1, 19))

AGENT_PERIOD = ["agent_name", "metric_time"]
ALL_MEASURES = [
    "model_name",
    "metric_time",
    "feature_name",
    "feature_type",
    "psi",
    "ks",
    "drift_status",
]

_TABLE_PREFIXES = {
    LLM_AGENT: "agent",
    CLASSIFICATION: "classifier",
    REGRESSION: "regressor",
}


def load_baseline_and_log(
    spark: SparkSession, data_dir: str, model_type: str = LLM_AGENT
) -> tuple[DataFrame, DataFrame]:
    """Load the baseline and log tables for a model type."""
    prefix = _TABLE_PREFIXES[model_type]
    return load(spark, data_dir, f"{prefix}_baseline"), load(
        spark, data_dir, f"{prefix}_log"
    )


def load_agent_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the agent log for jobs dominated by text processing, repartitioning it if it is small."""
    return repartition_if_small(load(spark, data_dir, "agent_log"))


def fleet_settings(spark: SparkSession, data_dir: str) -> FleetSettings:
    """Build settings to run every monitor in `monitor_config` on `RUN_DATE`, with a new output schema."""
    sources = {
        model_type: Source(
            table_path(data_dir, f"{prefix}_baseline"),
            table_path(data_dir, f"{prefix}_log"),
        )
        for model_type, prefix in _TABLE_PREFIXES.items()
    }
    config_path = table_path(data_dir, "monitor_config")
    return FleetSettings(
        config_path, sources, FEATURES, RUN_DATE, scratch_output(spark, "fleet")
    )


def standard_settings(
    spark: SparkSession, data_dir: str, model_type: str = LLM_AGENT
) -> MonitorSettings:
    """Build settings for a daily run on `RUN_DATE` over a model type's pooled tables, with a new output schema."""
    prefix = _TABLE_PREFIXES[model_type]
    return MonitorSettings(
        baseline_table=table_path(data_dir, f"{prefix}_baseline"),
        log_table=table_path(data_dir, f"{prefix}_log"),
        features=FEATURES,
        model_type=model_type,
        run_date=RUN_DATE,
        output=scratch_output(spark, prefix),
    )


def per_agent_settings(spark: SparkSession, data_dir: str) -> MonitorSettings:
    """Build the standard agent settings, with each agent scored against its own baseline."""
    return standard_settings(spark, data_dir).but(per_agent=True)


def without_lookbacks(settings: MonitorSettings) -> MonitorSettings:
    """Return a copy of `settings` with the baseline and scoring lookback filters disabled."""
    return settings.but(baseline_lookback_days=None, scoring_lookback_days=None)
