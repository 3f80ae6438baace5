"""Dashboard datasets derived from the metrics and feature detail tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, max_by, rank, when

from driftmark.operators.metrics import PERIOD_KEY

TILE_METRICS = (
    "overall_status",
    "max_feature_psi",
    "hallucination_rate_proxy",
    "accuracy",
    "mae",
)
SERIES_METRICS = ("max_feature_psi", "hallucination_rate_proxy", "request_count")


def latest_period(df: DataFrame) -> DataFrame:
    """Return the rows from each model's most recent period."""
    recency_rank = rank().over(
        Window.partitionBy("model_name").orderBy(col("metric_time").desc())
    )
    return (
        df.withColumn("_recency", recency_rank).filter("_recency = 1").drop("_recency")
    )


def kpi_tiles(metrics: DataFrame) -> DataFrame:
    """Return each model's latest KPIs. Nulls are not forward-filled from earlier periods."""
    return latest_period(metrics).select(
        *PERIOD_KEY, *(name for name in TILE_METRICS if name in metrics.columns)
    )


def time_series(metrics: DataFrame) -> DataFrame:
    """Unpivot metrics to long format for line charts, with one `metric_name` and `metric_value` per row."""
    wide_df = metrics.select(
        *PERIOD_KEY, *(col(name).cast("double").alias(name) for name in SERIES_METRICS)
    )
    return wide_df.unpivot(PERIOD_KEY, None, "metric_name", "metric_value")


def latest_feature_bars(detail: DataFrame) -> DataFrame:
    """Return bar chart data with the PSI of every feature in each model's most recent period."""
    return latest_period(detail).select(*PERIOD_KEY, "feature_name", "psi")


def feature_table(detail: DataFrame) -> DataFrame:
    """Return table data with each feature's latest PSI and drift status, and the period in which that status began."""
    feature_window = Window.partitionBy(
        "model_name", "feature_name", "feature_type"
    ).orderBy("metric_time")
    status_changed = (
        ~lag("drift_status").over(feature_window).eqNullSafe(col("drift_status"))
    )
    return (
        detail.withColumn("changed_at", when(status_changed, col("metric_time")))
        .groupBy("model_name", "feature_name", "feature_type")
        .agg(
            *(
                max_by(name, "metric_time").alias(name)
                for name in ("metric_time", "psi", "drift_status")
            ),
            F.max("changed_at").alias("status_since"),
        )
    )
