"""Monitor configuration: inputs, features, thresholds and output tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import Any
from zoneinfo import ZoneInfo

from pyspark.sql import Column

from driftmark.functions.periods import MICROS_PER_GRAIN, UTC
from driftmark.functions.text import CERTAINTY_PHRASES

LLM_AGENT = "llm_agent"
CLASSIFICATION = "classification"
REGRESSION = "regression"


@dataclass(frozen=True)
class Features:
    """Feature columns to score for drift. Duplicate names are removed.

    Null categories are bucketed under `null_label`, along with any values equal to that string.
    """

    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()
    null_label: str = "NULL"

    def __post_init__(self) -> None:
        for feature_type in ("numeric", "categorical"):
            names = getattr(self, feature_type)
            if isinstance(names, str):
                raise ValueError(
                    f"{feature_type} features must be a list of column names, not {names!r}"
                )
            object.__setattr__(self, feature_type, tuple(dict.fromkeys(names)))

    @property
    def names(self) -> tuple[str, ...]:
        """All distinct feature column names."""
        return tuple(dict.fromkeys((*self.numeric, *self.categorical)))


@dataclass(frozen=True)
class Thresholds:
    """Inclusive 'warning' and 'critical' thresholds for PSI and the hallucination rate.

    A threshold can be a Column when rows from several monitors are evaluated together.
    """

    psi_warn: float | Column = 0.10
    psi_crit: float | Column = 0.25
    hallucination_warn: float | Column = 0.05
    hallucination_crit: float | Column = 0.10


@dataclass(frozen=True)
class Columns:
    """Column names in the inference log. Only the columns a run uses need to exist.

    Set `context` to None for an agent that logs no retrieved context; its hallucination rate is then not computed.
    Set `expected_answer` to add `answer_overlap_rate` to an agent's metrics.
    """

    request_id: str = "request_id"
    event_time: str = "event_ts"
    ingest_time: str = "ingest_ts"
    agent: str = "agent_name"
    prediction: str = "prediction"
    label: str = "label"
    response: str = "response"
    context: str | None = "retrieved_context"
    expected_answer: str | None = None


@dataclass(frozen=True)
class Output:
    """Output destination: a schema, optionally qualified as `catalog.schema`, and the directory for its tables.

    If `location` is not set, the catalog's default location is used.
    """

    schema: str = "model_monitoring"
    location: str | None = None
    table_format: str = "parquet"
    metrics_table: str = "model_monitoring_metrics"
    detail_table: str = "model_monitoring_feature_detail"


@dataclass(frozen=True)
class MonitorSettings:
    """Settings for a single monitoring run.

    Attributes:
        baseline_table: Known-good reference traffic: a catalog table name, or a Parquet path if it contains a slash.
        log_table: The inference log, specified in the same way.
        model_name: The name under which results are stored.
        model_type: 'llm_agent' adds response quality, 'classification' adds accuracy and 'regression' adds mean
            absolute error. Any other type gets drift and volume metrics only.
        agent: Filter both tables to this agent.
        per_agent: Score each agent against its own baseline and store the results under the agent's name.
        grain: 'day' or 'hour', with period boundaries in `time_zone`.
        run_date: Reference date for the lookback windows. Defaults to today.
        baseline_lookback_days: Baseline lookback window in days, starting at midnight. None keeps all rows.
        scoring_lookback_days: The equivalent window for the log. Rows dated after the run date are kept.
        baseline_before: Exclusive end date for the baseline, for use when it is derived from the log itself.
        landed_by_run_date: Exclude log rows ingested after the run date, to reproduce a past run.
        require_baseline: Fail if the filtered baseline is empty, instead of treating every category as new.
        dedupe_requests: Deduplicate requests, keeping the most recently ingested row for each.
        approximate_edges: Compute deciles from a quantile sketch, with a rank error of at most 0.001.
        prediction_drift: Add prediction drift to the detail table. It does not affect a period's overall status.
        ks_distance: Add the exact Kolmogorov-Smirnov distance `ks` to the detail rows of numeric features.
        ignore_unlabelled: Exclude rows with no prediction or label from accuracy, instead of counting them as errors.
        certainty_phrases: Phrases that flag a response as overconfident.
        keep_history: Overwrite only this run's periods in the output tables, instead of doing a full overwrite.
        post_alerts: Add alerts to the alerts table, skipping those already raised by an earlier run.
    """

    baseline_table: str
    log_table: str
    features: Features = Features()
    model_name: str = "my_model_or_agent"
    model_type: str = LLM_AGENT
    columns: Columns = Columns()
    agent: str | None = None
    per_agent: bool = False
    grain: str = "day"
    time_zone: str = UTC
    run_date: date | None = None
    baseline_lookback_days: int | None = 30
    scoring_lookback_days: int | None = 7
    baseline_before: date | None = None
    landed_by_run_date: bool = False
    require_baseline: bool = False
    dedupe_requests: bool = False
    approximate_edges: bool = False
    prediction_drift: bool = False
    ks_distance: bool = False
    ignore_unlabelled: bool = False
    certainty_phrases: Sequence[str] = CERTAINTY_PHRASES
    thresholds: Thresholds = Thresholds()
    output: Output = Output()
    keep_history: bool = False
    post_alerts: bool = False

    def __post_init__(self) -> None:
        if self.grain not in MICROS_PER_GRAIN:
            raise ValueError(
                f"grain must be one of {sorted(MICROS_PER_GRAIN)}, not {self.grain!r}"
            )
        if not self.model_name:
            raise ValueError("model_name must not be empty")
        if self.prediction_drift and self.model_type not in (
            CLASSIFICATION,
            REGRESSION,
        ):
            raise ValueError(
                "prediction_drift needs a classification or regression model"
            )
        scores_numeric_predictions = (
            self.prediction_drift and self.model_type == REGRESSION
        )
        if self.ks_distance and not (
            self.features.numeric or scores_numeric_predictions
        ):
            raise ValueError("ks_distance needs something numeric to score")
        today = datetime.now(ZoneInfo(self.time_zone)).date()
        object.__setattr__(self, "run_date", self.run_date or today)

    def but(self, **overrides: Any) -> MonitorSettings:
        """Return a copy with the given settings overridden."""
        return replace(self, **overrides)

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> MonitorSettings:
        """Build settings from parsed JSON, with nested objects for settings groups and ISO 8601 strings for dates."""
        return cls(**_parse_values(config))


@dataclass(frozen=True)
class Source:
    """Baseline and log tables shared by all fleet monitors of one model type.

    `columns` provides default column names, which a monitor can override. `features` overrides the fleet's features.
    """

    baseline_table: str
    log_table: str
    columns: Columns = Columns()
    features: Features | None = None


@dataclass(frozen=True)
class FleetSettings:
    """Settings for running every monitor in a config table. Periods are in UTC.

    Attributes:
        config_table: One row per monitor: a unique `model_name`, `model_type`, `agent_filter` (null for all agents),
            `use_context`, `numeric_features`, `categorical_features`, `time_grain` ('hour', otherwise daily),
            `baseline_lookback_days`, `scoring_lookback_days` and the four `Thresholds`. The optional columns
            `timestamp_col`, `agent_name_col`, `prediction_col`, `label_col`, `response_col` and `context_col` point
            a monitor at other columns of the same data type; null falls back to the source's column name.
        sources: Input tables by model type. Unknown types use the 'llm_agent' tables and get drift and volume only.
        features: Features that monitors can select. A source with no `features` override must contain all of them.
        run_date: Reference date for the lookback windows. Defaults to today.
        keep_history: Overwrite only this run's periods in the output tables, instead of doing a full overwrite.
        post_alerts: Add alerts to the alerts table, skipping those already raised by an earlier run.
        prediction_drift: Add prediction drift for classifiers and regressors to the detail table.
        ks_distance: Add the exact Kolmogorov-Smirnov distance `ks` of numeric features to the detail table.
    """

    config_table: str
    sources: Mapping[str, Source]
    features: Features = Features()
    run_date: date | None = None
    output: Output = Output()
    keep_history: bool = False
    post_alerts: bool = False
    prediction_drift: bool = False
    ks_distance: bool = False

    def __post_init__(self) -> None:
        if not self.sources:
            raise ValueError("a fleet needs the tables of at least one model type")
        object.__setattr__(
            self, "run_date", self.run_date or datetime.now(ZoneInfo(UTC)).date()
        )

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> FleetSettings:
        """Build settings from parsed JSON, in the same format as `MonitorSettings.from_mapping`."""
        return cls(**_parse_values(config))


def _parse_values(config: Mapping[str, Any]) -> dict[str, Any]:
    group_classes = {
        "features": Features,
        "columns": Columns,
        "thresholds": Thresholds,
        "output": Output,
    }
    parsed = {
        name: group_cls(**config[name])
        for name, group_cls in group_classes.items()
        if config.get(name) is not None
    }
    if "sources" in config:
        parsed["sources"] = {
            model_type: Source(**_parse_values(source))
            for model_type, source in config["sources"].items()
        }
    dates = {
        name: date.fromisoformat(config[name])
        for name in ("run_date", "baseline_before")
        if config.get(name)
    }
    return {**config, **parsed, **dates}
