"""Validate the hand-edited monitor config table against the data, since fleet runs silently tolerate misconfiguration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from driftmark.functions.periods import MICROS_PER_GRAIN
from driftmark.plans.fleet import Fleet
from driftmark.settings import CLASSIFICATION, LLM_AGENT, REGRESSION, FleetSettings


def audit_fleet(spark: SparkSession, settings: FleetSettings) -> DataFrame:
    """Return the fleet's likely misconfigurations.

    Each row has the `model_name`, the `finding`, the offending `setting` and its `value` as a string:

    - 'unknown_feature': a configured feature is not scored;
    - 'unusable_column': the monitor references a column it cannot read, so it does not run;
    - 'unknown_model_type': the monitor reports drift and volume only;
    - 'unknown_grain': the monitor falls back to daily grain;
    - 'warning_unreachable': a warning threshold is at or above the critical threshold;
    - 'no_traffic': the lookback window has no log rows, so the monitor reports nothing;
    - 'no_baseline': the lookback window has no baseline rows, so every category counts as new.
    """
    fleet = Fleet(spark, settings)
    checks = array(
        _build_finding(
            "unknown_model_type",
            "model_type",
            ~col("model_type").isin(LLM_AGENT, CLASSIFICATION, REGRESSION),
        ),
        _build_finding(
            "unknown_grain", "time_grain", ~col("time_grain").isin(*MICROS_PER_GRAIN)
        ),
        _build_finding("warning_unreachable", "psi_warn", expr("psi_warn >= psi_crit")),
        _build_finding(
            "warning_unreachable",
            "hallucination_warn",
            expr("hallucination_warn >= hallucination_crit"),
        ),
        _build_finding("no_traffic", "agent_filter", expr("log_rows = 0")),
        _build_finding("no_baseline", "agent_filter", expr("baseline_rows = 0")),
    )
    findings_df = fleet.coverage().select("model_name", inline(array_compact(checks)))
    unknown_features_df = fleet.ignored_features().selectExpr(
        "model_name", "'unknown_feature'", "feature_type || '_features'", "feature_name"
    )
    unusable_columns_df = fleet.rejected().selectExpr(
        "model_name", "'unusable_column'", "setting", "column_name"
    )
    return findings_df.union(unknown_features_df).union(unusable_columns_df)


def _build_finding(name: str, setting: str, condition: Column) -> Column:
    value = col(setting).cast("string")
    return when(
        condition,
        struct(
            lit(name).alias("finding"),
            lit(setting).alias("setting"),
            value.alias("value"),
        ),
    )
