"""Run all monitors in a config table as a single job.

The config stays a DataFrame and is joined to the logs, so sixty monitors need no more scans than one, and each text
is checked once regardless of how many monitors use it. Monitors that read the same log columns share a source
projection (`_reading`). Those that also have the same agent, grain and lookbacks form a monitor group (`_watch`),
and drift is computed once per group.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, fields, replace
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    inline,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from driftmark.functions.periods import start_of_day, period_number, period_start
from driftmark.functions.values import column, literal, quoted
from driftmark.operators.alerts import threshold_alerts
from driftmark.operators.lookup import Lookup
from driftmark.operators.measures import (
    PREDICTION_COLUMNS,
    rename_prediction_scores,
    with_ks,
    with_prediction_feature,
)
from driftmark.operators.metrics import MonitorResult, build_monitor_result
from driftmark.operators.profile import (
    CATEGORICAL,
    NUMERIC,
    BaselineProfile,
    count_by_category,
)
from driftmark.operators.reshape import (
    categories,
    column_as_instant,
    columns_as_doubles,
    column_at_or_after,
    union_all,
)
from driftmark.operators.traffic import (
    METRICS,
    QUALITY_METRICS,
    merge_sums,
    row_measures,
    compute_traffic_means,
    aggregate_traffic,
)
from driftmark.plans.concurrency import run_concurrently
from driftmark.plans.fleet_config import (
    LoadedSource,
    by_source,
    feature_list,
    ignored_features,
    with_resolved_columns,
)
from driftmark.plans.outbox import AlertOutbox
from driftmark.plans.outputs import MonitorTables
from driftmark.settings import LLM_AGENT, Columns, Features, FleetSettings, Thresholds
from driftmark.sources.scratch import checkpoint
from driftmark.sources.store import Store
from driftmark.sources.tables import read_table

IGNORED_FEATURES_TABLE = "model_monitoring_ignored_features"
REJECTED_MONITORS_TABLE = "model_monitoring_rejected_monitors"

# Owner name for fleet-level history and alerts.
FLEET = "fleet"

_LOG = logging.getLogger(__name__)

# Columns that determine which monitors a row is routed to. Lookbacks start at midnight, so hourly precision is enough.
_ROUTING_KEY = ["_reading", "_agent", "_hour"]

_LOOKBACK_COLUMNS = {
    "baseline": "baseline_lookback_days",
    "log": "scoring_lookback_days",
}

# Settings that determine which rows a monitor reads and how they are bucketed into periods.
_MONITOR_GROUP_KEY = ["_reading", "_scope", "_is_hourly", *_LOOKBACK_COLUMNS.values()]


def run_fleet(spark: SparkSession, settings: FleetSettings) -> DataFrame:
    """Run all configured monitors, write the two shared output tables, refresh the views and return the stored metrics.

    Configured features that the source does not provide are ignored. Monitors that reference an unusable column are
    rejected while the rest still run. Each case is written to its own table and logged as a warning.
    """
    fleet = Fleet(spark, settings)
    store = Store(spark, settings.output)
    tables = MonitorTables(store)

    def report_issues(table: str, issues_df: DataFrame, description: str) -> None:
        if not store.overwrite(table, issues_df).isEmpty():
            _LOG.warning("Some %s; see %s", description, store.name(table))

    result, *_ = run_concurrently(
        spark,
        fleet.evaluate,
        lambda: report_issues(
            IGNORED_FEATURES_TABLE,
            fleet.ignored_features(),
            "configured features were ignored",
        ),
        lambda: report_issues(
            REJECTED_MONITORS_TABLE, fleet.rejected(), "monitors were rejected"
        ),
    )
    if settings.keep_history:
        tables.add_to_history(result, FLEET, settings.run_date)
    else:
        tables.replace(result)
    tables.create_views()
    if settings.post_alerts:
        AlertOutbox(store, FLEET).post(fleet.alerts(result.metrics), settings.run_date)
    return tables.metrics()


@dataclass(frozen=True)
class _SourceProjection:
    """A selection of source columns shared by one or more monitors."""

    number: int
    source: str
    columns: Columns


class Fleet:
    """The individual steps of a fleet run, for callers that need the results without writing them."""

    def __init__(self, spark: SparkSession, settings: FleetSettings) -> None:
        self.spark = spark
        self.settings = settings
        self.config = read_table(spark, settings.config_table)
        self._sources = {
            name: LoadedSource.of(spark, settings, name) for name in settings.sources
        }
        self._offered = {
            name: (
                with_prediction_feature(source.features, name)
                if settings.prediction_drift
                else source.features
            )
            for name, source in self._sources.items()
        }
        self._described = with_resolved_columns(
            self.config, self._sources, settings.prediction_drift
        )
        self._monitors = Lookup(
            _with_monitor_groups(
                self._with_scored_features(
                    self._described.filter("size(_unusable) = 0")
                )
            ),
            readings=collect_set(struct("_reading", "_source", "_columns")),
            pooled=collect_set(when(col("agent_filter").isNull(), col("_reading"))),
            features=array_distinct(flatten(collect_set("_watched"))),
            **{
                side: F.max(lookback_col)
                for side, lookback_col in _LOOKBACK_COLUMNS.items()
            },
        )
        projection_rows = sorted(self._monitors.measures["readings"])
        self._readings = [
            _SourceProjection(projection_id, source, Columns(**columns.asDict()))
            for projection_id, source, columns in projection_rows
        ]
        if missing_sources := {
            projection.source for projection in self._readings
        } - set(settings.sources):
            raise ValueError(
                f"no tables are given for monitors of type {', '.join(sorted(missing_sources))}"
            )

    def evaluate(self) -> MonitorResult:
        """Compute both output tables for all valid monitors, applying each monitor's own thresholds."""
        return build_monitor_result(
            *run_concurrently(self.spark, self._scores, self._traffic),
            _per_monitor_thresholds(),
        )

    def alerts(self, metrics: DataFrame) -> DataFrame:
        """Return the `threshold_alerts` for the fleet's metrics, applying each monitor's own thresholds."""
        return threshold_alerts(
            self._monitors.join(metrics, ["model_name"]), _per_monitor_thresholds()
        )

    def rejected(self) -> DataFrame:
        """Return the `model_name`, `setting` and `column_name` of each invalid column setting that blocks a monitor."""
        return self._described.select("model_name", inline("_unusable"))

    def ignored_features(self) -> DataFrame:
        """Return each monitor's configured features that its source does not provide."""
        return union_all(
            ignored_features(
                self._described.filter(col("_source") == name), source.features
            )
            for name, source in self._sources.items()
        )

    def coverage(self) -> DataFrame:
        """Return each valid monitor's config with its matching row counts as `baseline_rows` and `log_rows`."""
        monitors = self._monitors.rows
        for side in _LOOKBACK_COLUMNS:
            hourly_counts = union_all(
                self._read(name, side).groupBy(*_ROUTING_KEY).count()
                for name in self._sources
            )
            group_counts = (
                self._routed(hourly_counts, side)
                .groupBy("_watch")
                .agg(F.sum("count").alias(f"{side}_rows"))
            )
            monitors = monitors.join(group_counts, "_watch", "left")
        count_cols = [f"{side}_rows" for side in _LOOKBACK_COLUMNS]
        return monitors.select(*self.config.columns, *count_cols).fillna(0, count_cols)

    def _with_scored_features(self, monitors: DataFrame) -> DataFrame:
        """Add the features that each monitor scores as `_numeric` and `_categorical`."""
        prediction_features = lit(list(PREDICTION_COLUMNS.values()))
        for feature_type in (NUMERIC, CATEGORICAL):
            available = by_source(
                {
                    name: feature_list(features, feature_type)
                    for name, features in self._offered.items()
                }
            )
            requested = concat(f"{feature_type}_features", prediction_features)
            monitors = monitors.withColumn(
                f"_{feature_type}", array_intersect(available, requested)
            )
        return monitors

    def _used(self, *feature_sets: Features) -> Features:
        """Return the features in `feature_sets` that at least one monitor scores."""
        used_names = self._monitors.measures["features"]
        names_by_type = (
            [
                name
                for features in feature_sets
                for name in getattr(features, feature_type)
                if name in used_names
            ]
            for feature_type in (NUMERIC, CATEGORICAL)
        )
        return Features(*names_by_type, self.settings.features.null_label)

    def _scores(self) -> DataFrame:
        features = self._used(*self._offered.values())
        baseline = self._watched_numbers("baseline", features)
        log = _with_metric_time(self._watched_numbers("log", features))
        numeric_profile = BaselineProfile.build(
            baseline, replace(features, categorical=[]), ["_watch"]
        )
        profile = numeric_profile.with_categories(
            features.categorical, self._watched_categories("baseline", features)
        )
        scores = profile.score_counts(
            union_all(
                [numeric_profile.count(log), self._watched_categories("log", features)]
            )
        )
        if self.settings.ks_distance:
            scores = with_ks(scores, baseline, log, features, ["_watch"])
        is_configured = f"array_contains(if(feature_type = '{NUMERIC}', _numeric, _categorical), feature_name)"
        return rename_prediction_scores(
            self._monitors.join(scores, ["_watch"]).filter(is_configured),
            col("_columns.prediction"),
        )

    def _watched_numbers(self, side: str, features: Features) -> DataFrame:
        """Return each row's numeric features once per matching monitor group, since each group has its own bins.

        Features that no monitor in the group scores are set to null, so they add almost no processing cost.
        """
        masked_features = {
            name: expr(f"if(_uses[{i}], {quoted(name)}, NULL)")
            for i, name in enumerate(features.numeric)
        }
        usage_flags = ", ".join(
            f"array_contains(_watched, {literal(name)})" for name in features.numeric
        )
        return self._routed(
            self._feature_rows(side), side, expr(f"array({usage_flags}) AS _uses")
        ).withColumns(masked_features)

    def _watched_categories(self, side: str, features: Features) -> DataFrame:
        """Return category counts per monitor group. Rows are pre-aggregated once, so only the counts are routed."""
        hourly_counts = count_by_category(
            self._feature_rows(side), features, _ROUTING_KEY
        )
        routed_df = _with_metric_time(
            self._routed(hourly_counts, side, col("_watched"))
        )
        group_cols = [
            "_watch",
            "feature_name",
            "feature_type",
            "bucket",
            *(["metric_time"] if side == "log" else []),
        ]
        monitored_df = routed_df.filter("array_contains(_watched, feature_name)")
        return monitored_df.groupBy(*group_cols).agg(
            F.sum("row_count").alias("row_count")
        )

    def _feature_rows(self, side: str) -> DataFrame:
        """Cast the scored features of all sources to common types and union them into one DataFrame."""
        source_dfs = []
        for source_name, available_features in self._offered.items():
            df = self._read(source_name, side)
            used_features = self._used(available_features)
            if PREDICTION_COLUMNS.get(source_name) in used_features.names:
                df = df.withColumn(
                    PREDICTION_COLUMNS[source_name],
                    self._by_reading(
                        source_name, lambda columns: column(columns.prediction)
                    ),
                )
            df = df.withColumns(
                {
                    **columns_as_doubles(df, used_features.numeric),
                    **categories(used_features),
                }
            )
            source_dfs.append(
                df.selectExpr(*_ROUTING_KEY, *map(quoted, used_features.names))
            )
        return union_all(source_dfs)

    def _traffic(self) -> DataFrame:
        hourly_sums = union_all(map(self._hourly_sums, self._sources))
        period_sums = checkpoint(
            merge_sums(
                _with_metric_time(self._routed(hourly_sums, "log")),
                ["_watch", "metric_time"],
            )
        )
        metric_conditions = dict.fromkeys(
            QUALITY_METRICS, col("model_type") == LLM_AGENT
        )
        metric_conditions["hallucination_rate_proxy"] &= col("use_context")
        traffic = self._monitors.join(compute_traffic_means(period_sums), ["_watch"])
        return traffic.withColumns(
            {
                metric: when(condition, col(metric))
                for metric, condition in metric_conditions.items()
            }
        )

    def _hourly_sums(self, source_name: str) -> DataFrame:
        df = self._read(source_name, "log")
        unfiltered_projection_ids = self._monitors.measures["pooled"]
        if self._monitors.is_small and any(
            projection.number not in unfiltered_projection_ids
            for projection in self._readings_of(source_name)
        ):
            # Text checks run before routing, so filter out each projection's unmonitored agents first.
            df = df.withColumn(
                "_scope",
                _scope(
                    when(
                        ~col("_reading").isin(unfiltered_projection_ids), col("_agent")
                    )
                ),
            )
            df = self._monitors.join(df, ["_reading", "_scope"], "left_semi")
        measures_by_columns = {
            projection.columns: row_measures(source_name, projection.columns)
            for projection in self._readings_of(source_name)
        }
        measures = {
            metric: self._by_reading(
                source_name, lambda columns: measures_by_columns[columns][metric]
            )
            for metric in METRICS
        }
        return aggregate_traffic(df, _ROUTING_KEY, measures)

    def _readings_of(self, source_name: str) -> list[_SourceProjection]:
        """Return a source's projections. An unused source gets its default columns under an ID that matches no monitor."""
        projections = [
            projection
            for projection in self._readings
            if projection.source == source_name
        ]
        return projections or [
            _SourceProjection(0, source_name, self._sources[source_name].columns)
        ]

    def _by_reading(
        self, source_name: str, build_expr: Callable[[Columns], Column]
    ) -> Column:
        """Build a CASE expression that applies `build_expr` to the columns of each row's projection (`_reading`)."""
        first, *rest = self._readings_of(source_name)
        return reduce(
            lambda acc, projection: when(
                col("_reading") == projection.number, build_expr(projection.columns)
            ).otherwise(acc),
            rest,
            build_expr(first.columns),
        )

    def _read(self, source_name: str, side: str) -> DataFrame:
        """Read a table with the longest lookback pushed down as a filter, and emit each row once per projection."""
        df, projections, run_date = (
            getattr(self._sources[source_name], side),
            self._readings_of(source_name),
            self.settings.run_date,
        )
        max_lookback_days = self._monitors.measures[side] or 0
        if max_lookback_days < (run_date - date.min).days:
            start = start_of_day(run_date, days_back=max(max_lookback_days, 0))
            time_cols = sorted(
                {projection.columns.event_time for projection in projections}
            )
            df = df.filter(
                reduce(
                    or_,
                    (column_at_or_after(df, time_col, start) for time_col in time_cols),
                )
            )
        agent = self._by_reading(
            source_name, lambda columns: column(columns.agent).cast("string")
        )
        hour = period_start(
            self._by_reading(
                source_name, lambda columns: column_as_instant(df, columns.event_time)
            ),
            "hour",
        )
        projection_ids = lit([projection.number for projection in projections]).cast(
            "array<bigint>"
        )
        df = df.withColumn(
            "_reading",
            explode(projection_ids) if len(projections) > 1 else projection_ids[0],
        )
        return df.withColumns({"_agent": agent, "_hour": hour})

    def _routed(self, df: DataFrame, side: str, *extra_cols: Column) -> DataFrame:
        """Fan out each row to every matching monitor group, adding any `extra_cols` from the group."""
        scopes = array_distinct(array(_scope(lit(None)), _scope(col("_agent"))))
        first_day = (
            period_number(start_of_day(self.settings.run_date))
            - col(_LOOKBACK_COLUMNS[side])
        ).alias("_first_day")
        join_keys = ["_reading", "_scope"]
        routes = self._monitors.rows.filter("_leads_watch").select(
            *join_keys, "_watch", "_is_hourly", first_day, *extra_cols
        )
        routed_df = self._monitors.join(
            df.withColumn("_scope", explode(scopes)), join_keys, part=routes
        )
        return routed_df.filter(period_number("_hour") >= col("_first_day"))


def _with_metric_time(routed_df: DataFrame) -> DataFrame:
    period = when(col("_is_hourly"), col("_hour")).otherwise(period_start("_hour"))
    return routed_df.withColumn("metric_time", period)


def _per_monitor_thresholds() -> Thresholds:
    return Thresholds(**{field.name: col(field.name) for field in fields(Thresholds)})


def _with_monitor_groups(monitors: DataFrame) -> DataFrame:
    """Add each monitor's projection ID, scope, group ID and group features, and flag one representative per group."""
    keyed_df = monitors.withColumns(
        {
            "_reading": xxhash64("_source", "_columns"),
            "_scope": _scope(col("agent_filter")),
            "_is_hourly": col("time_grain") == "hour",
        }
    )
    group_window = Window.partitionBy("_watch")
    return keyed_df.withColumn("_watch", xxhash64(*_MONITOR_GROUP_KEY)).withColumns(
        {
            "_watched": array_distinct(
                flatten(
                    collect_set(concat("_numeric", "_categorical")).over(group_window)
                )
            ),
            "_leads_watch": row_number().over(group_window.orderBy("model_name")) == 1,
        }
    )


def _scope(agent: Column) -> Column:
    """Build a join key for a single agent, or for all agents if `agent` is null."""
    return coalesce(concat(lit("agent:"), agent), lit("all"))
