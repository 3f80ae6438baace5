"""Resolve each monitor's tables, columns and features from the hand-edited config table, and flag invalid monitors."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
)

from driftmark.functions.values import quoted
from driftmark.operators.profile import CATEGORICAL, NUMERIC
from driftmark.operators.traffic import get_measured_columns
from driftmark.settings import (
    CLASSIFICATION,
    LLM_AGENT,
    REGRESSION,
    Columns,
    Features,
    FleetSettings,
)
from driftmark.sources.tables import read_table, require_columns

_IS_PREDICTIVE_MODEL = f"model_type IN ('{CLASSIFICATION}', '{REGRESSION}')"

# Maps each log column role to its optional override setting and a SQL predicate for whether a monitor requires it.
COLUMN_ROLES = {
    "event_time": ("timestamp_col", "true"),
    "agent": ("agent_name_col", "agent_filter IS NOT NULL"),
    "prediction": ("prediction_col", _IS_PREDICTIVE_MODEL),
    "label": ("label_col", _IS_PREDICTIVE_MODEL),
    "response": ("response_col", f"model_type = '{LLM_AGENT}'"),
    "context": ("context_col", f"model_type = '{LLM_AGENT}' AND use_context"),
}


@dataclass(frozen=True)
class LoadedSource:
    """The baseline and log tables for one model type, with their default `columns` and available `features`."""

    baseline: DataFrame
    log: DataFrame
    columns: Columns
    features: Features

    @classmethod
    def of(
        cls, spark: SparkSession, settings: FleetSettings, model_type: str
    ) -> LoadedSource:
        """Load both tables, raising an error if a required default column or feature is missing."""
        source = settings.sources[model_type]
        columns = source.columns
        features = source.features or settings.features
        baseline = read_table(spark, source.baseline_table)
        log = read_table(spark, source.log_table)
        shared_cols = [columns.event_time, columns.agent, *features.names]
        if settings.prediction_drift and model_type != LLM_AGENT:
            shared_cols.append(columns.prediction)
        require_columns(baseline, shared_cols, source.baseline_table)
        require_columns(
            log,
            shared_cols + get_measured_columns(model_type, columns),
            source.log_table,
        )
        return cls(baseline, log, columns, features)

    def fitting(self, role: str, require_in_baseline: bool) -> list[str]:
        """Return the log columns with the same data type as the role's default column."""
        default_col = getattr(self.columns, role) or self.columns.response
        if default_col.lower() not in map(str.lower, self.log.columns):
            return []
        ((_, expected_type),) = self.log.select(quoted(default_col)).dtypes
        fields = [
            field
            for field in self.log.dtypes
            if not require_in_baseline or field in self.baseline.dtypes
        ]
        return [name for name, data_type in fields if data_type == expected_type]


def source_model_type() -> Column:
    """Return the model type whose tables a monitor reads. Unknown types fall back to `LLM_AGENT`."""
    return when(expr(_IS_PREDICTIVE_MODEL), col("model_type")).otherwise(LLM_AGENT)


def by_source(values: Mapping[str, Column]) -> Column:
    """Select the entry of `values` that matches each monitor's `_source`."""
    return coalesce(
        *(when(col("_source") == name, value) for name, value in values.items())
    )


def with_resolved_columns(
    config: DataFrame, sources: Mapping[str, LoadedSource], prediction_drift: bool
) -> DataFrame:
    """Add each monitor's `_source`, resolved column names by role (`_columns`) and invalid overrides (`_unusable`).

    Overrides for roles a monitor does not require are ignored. All other overrides must exactly match the name of a
    column with the same data type as the default column.
    """
    shared_roles = [
        "event_time",
        "agent",
        *(["prediction"] if prediction_drift else []),
    ]
    resolved_cols, errors = [], []
    for role, (setting, is_required) in COLUMN_ROLES.items():
        override = (
            when(expr(is_required), col(setting))
            if setting in config.columns
            else lit(None)
        )
        override = override.cast("string")
        default = by_source(
            {
                name: lit(getattr(source.columns, role))
                for name, source in sources.items()
            }
        )
        resolved_cols.append(coalesce(override, default).alias(role))
        if setting in config.columns:
            is_valid = by_source(
                {
                    name: override.isin(source.fitting(role, role in shared_roles))
                    for name, source in sources.items()
                }
            )
            errors.append(
                when(override.isNotNull() & ~is_valid, struct(lit(setting), override))
            )
    invalid_overrides = array_compact(
        array(*errors).cast("array<struct<setting: string, column_name: string>>")
    )
    return config.withColumn("_source", source_model_type()).withColumns(
        {"_columns": struct(*resolved_cols), "_unusable": invalid_overrides}
    )


def ignored_features(config: DataFrame, features: Features) -> DataFrame:
    """Return each monitor's configured features that do not match a known feature of the same type."""

    def find_unknown_features(feature_type: str) -> DataFrame:
        unknown_names = explode(
            array_except(
                f"{feature_type}_features", feature_list(features, feature_type)
            )
        )
        return config.select(
            "model_name",
            lit(feature_type).alias("feature_type"),
            unknown_names.alias("feature_name"),
        )

    return find_unknown_features(NUMERIC).union(find_unknown_features(CATEGORICAL))


def feature_list(features: Features, feature_type: str) -> Column:
    """Return the numeric or categorical feature names as an array literal."""
    return lit(list(getattr(features, feature_type))).cast("array<string>")
