"""Backfill and incrementally update drift history by scoring each day of a log against its own baseline window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from driftmark.functions.periods import (
    MICROS_PER_GRAIN,
    UTC,
    from_micros,
    period_number,
    to_micros,
)
from driftmark.operators.measures import with_ks
from driftmark.operators.profile import BaselineProfile
from driftmark.operators.psi import with_drift_status
from driftmark.operators.reshape import (
    OverlappingGroups,
    column_as_instant,
    column_at_or_after,
)
from driftmark.plans.monitor import Monitor
from driftmark.plans.outputs import MonitorTables
from driftmark.settings import MonitorSettings
from driftmark.sources.scratch import checkpoint
from driftmark.sources.store import Store, empty_dataframe
from driftmark.sources.tables import read_table

PROGRESS_TABLE = "backfill_progress"


def run_backfill(
    spark: SparkSession,
    settings: MonitorSettings,
    resume: bool = True,
    days_per_step: int = 31,
    landed_before: datetime | None = None,
) -> DataFrame:
    """Score every UTC day of the log, write the scores to the feature detail history table and return that table.

    Each day's baseline window starts `baseline_lookback_days` earlier, and `baseline_rows` holds its row count. Days
    are upserted in batches into the same table that monitors with history enabled write to.

    Each run records the number of log rows scored per day. With `resume`, only days that have gained rows are
    reprocessed, however late those rows arrived, so the same call can run as a scheduled incremental update. `last_run`
    identifies the run that last scored a day. Rows ingested at or after `landed_before` are deferred to a later run.
    No alerts are raised.
    """
    if settings.time_zone != UTC or settings.baseline_lookback_days is None:
        raise ValueError("a backfill needs UTC days and a baseline lookback")
    log = read_table(spark, settings.log_table)
    if landed_before is not None:
        log = log.filter(
            ~column_at_or_after(
                log, settings.columns.ingest_time, from_micros(to_micros(landed_before))
            )
        )
    monitor = Monitor(
        spark, settings.but(baseline_lookback_days=None, scoring_lookback_days=None)
    )
    log = monitor.log(log)
    baseline = monitor.baseline()
    store = Store(spark, settings.output)
    tables = MonitorTables(store)
    tables.declare_history()

    store.declare(
        PROGRESS_TABLE,
        empty_dataframe(spark, "monitor string, run int, day bigint, log_rows bigint"),
    )
    progress_df = store.read(PROGRESS_TABLE).filter(
        col("monitor") == settings.model_name
    )
    progress_by_day = dict(
        progress_df.groupBy("day").agg(F.max(struct("run", "log_rows"))).collect()
    )
    run_number = lit(
        1 + max((progress.run for progress in progress_by_day.values()), default=0)
    )
    daily_counts = checkpoint(
        log.groupBy(period_number("metric_time").alias("day")).agg(
            count("*").alias("log_rows")
        )
    )
    pending_days = [
        day
        for day, row_count in daily_counts.collect()
        if not (
            resume
            and day in progress_by_day
            and row_count <= progress_by_day[day].log_rows
        )
    ]

    for days in batched(sorted(pending_days), days_per_step):
        scores = _score_days(
            monitor, baseline, log, days, settings.baseline_lookback_days
        )
        tables.upsert_detail(
            checkpoint(scores.withColumn("last_run", run_number)),
            settings.model_name,
            days,
        )
        completed_df = daily_counts.filter(col("day").isin(*days)).withColumns(
            {"monitor": lit(settings.model_name), "run": run_number}
        )
        store.append(PROGRESS_TABLE, completed_df.coalesce(1))
    tables.create_feature_drift_view()
    return tables.detail()


def _score_days(
    monitor: Monitor,
    baseline: DataFrame,
    log: DataFrame,
    days: Sequence[int],
    lookback_days: int,
) -> DataFrame:
    """Score a batch of days with shared scans, reusing daily counts across their overlapping baseline windows."""
    settings = monitor.settings
    time_col = monitor.settings.columns.event_time
    keys = [*monitor.keys, "run_day"]
    log_start, log_end, baseline_start = (
        from_micros(day * MICROS_PER_GRAIN["day"])
        for day in (days[0], days[-1] + 1, days[0] - lookback_days)
    )
    log = log.filter(
        column_at_or_after(log, time_col, log_start)
        & ~column_at_or_after(log, time_col, log_end)
    )
    log = log.withColumn("run_day", period_number("metric_time")).filter(
        col("run_day").isin(*days)
    )
    baseline = baseline.filter(column_at_or_after(baseline, time_col, baseline_start))
    baseline = baseline.withColumn(
        "baseline_day", period_number(column_as_instant(baseline, time_col))
    )

    windows = OverlappingGroups(
        "run_day",
        days,
        [*monitor.keys, "baseline_day"],
        f"baseline_day >= run_day - {lookback_days}",
    )
    scores = BaselineProfile.build(
        baseline, monitor.features, keys, settings.approximate_edges, windows
    ).score(log)
    if settings.ks_distance:
        scores = with_ks(scores, windows.assign(baseline), log, monitor.features, keys)
    daily_counts = windows.assign(baseline.groupBy(*windows.by).count())
    window_counts = daily_counts.groupBy(*keys).agg(
        F.sum("count").alias("baseline_rows")
    )
    scores = scores.join(window_counts, keys, "left").fillna(0, ["baseline_rows"])
    return with_drift_status(monitor.named_scores(scores), settings.thresholds)
