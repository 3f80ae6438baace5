"""Build alert rows for a downstream notification system to route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from driftmark.functions.periods import period_number, add_hours
from driftmark.functions.scores import CRITICAL, NORMAL, threshold_status
from driftmark.operators.metrics import PERIOD_KEY
from driftmark.settings import Thresholds


def threshold_alerts(
    metrics: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one row per model, period and metric that reaches a threshold, with the highest threshold reached."""

    def check_metric(metric: str, warn: Column | float, crit: Column | float) -> Column:
        severity = threshold_status(col(metric), warn, crit)
        return struct(
            lit(metric).alias("metric_name"),
            col(metric).alias("metric_value"),
            severity.alias("severity"),
            when(severity == CRITICAL, crit)
            .otherwise(warn)
            .cast("double")
            .alias("threshold"),
        )

    checks = array(
        check_metric("max_feature_psi", thresholds.psi_warn, thresholds.psi_crit),
        check_metric(
            "hallucination_rate_proxy",
            thresholds.hallucination_warn,
            thresholds.hallucination_crit,
        ),
    )
    return metrics.select(*PERIOD_KEY, inline(checks)).filter(col("severity") != NORMAL)


def alert_episodes(
    hourly: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Merge each agent's consecutive hours of high hallucination rate in `hourly_grounding` output into episodes."""
    rate = col("ungrounded_count") / col("request_count")
    breaches = hourly.filter(_severity(rate, thresholds) != NORMAL)
    # Gaps and islands: the hour minus the row number is constant within a run of consecutive hours.
    row_number = F.row_number().over(
        Window.partitionBy("agent_name").orderBy("metric_time")
    )
    episodes = (
        breaches.withColumn(
            "episode", period_number("metric_time", "hour") - row_number
        )
        .groupBy("agent_name", "episode")
        .agg(
            F.min("metric_time").alias("episode_start"),
            add_hours(F.max("metric_time"), 1).alias("episode_end"),
            F.sum("request_count").alias("request_count"),
            F.sum("ungrounded_count").alias("ungrounded_count"),
            F.max(rate).alias("peak_rate"),
        )
    )
    return episodes.drop("episode").withColumn(
        "severity", _severity(col("peak_rate"), thresholds)
    )


def sliding_alerts(
    hourly: DataFrame, window_hours: int = 24, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the sliding windows (one-hour slide) in which an agent's hallucination rate reaches a threshold.

    Windows aggregate `hourly_grounding` output, so overlapping windows replicate hourly counts instead of raw log rows.
    """
    window = F.window("metric_time", f"{window_hours} hours", "1 hour")
    rate = (F.sum("ungrounded_count") / F.sum("request_count")).alias(
        "hallucination_rate_proxy"
    )
    windows = hourly.groupBy("agent_name", window).agg(
        F.sum("request_count").alias("request_count"), rate
    )
    return windows.select(
        "agent_name",
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "request_count",
        "hallucination_rate_proxy",
        _severity(col("hallucination_rate_proxy"), thresholds).alias("severity"),
    ).filter(col("severity") != NORMAL)


def _severity(rate: Column, thresholds: Thresholds) -> Column:
    return threshold_status(
        rate, thresholds.hallucination_warn, thresholds.hallucination_crit
    )
