"""Incremental updates of the monitoring tables from new log rows only."""

from __future__ import annotations

import hashlib
from collections.abc import Collection
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, unix_micros

from driftmark.functions.periods import from_micros, period_number, to_micros
from driftmark.functions.values import quoted
from driftmark.operators.measures import with_ks
from driftmark.operators.metrics import build_monitor_result
from driftmark.operators.profile import BaselineProfile
from driftmark.operators.reshape import column_as_instant, column_at_or_after
from driftmark.operators.traffic import (
    merge_sums,
    compute_traffic_means,
    aggregate_traffic,
)
from driftmark.plans.baselines import get_or_create_profile
from driftmark.plans.concurrency import run_concurrently
from driftmark.plans.ledger import Ledger
from driftmark.plans.monitor import Monitor
from driftmark.plans.outbox import post_alerts_if_wanted
from driftmark.plans.outputs import MonitorTables
from driftmark.settings import MonitorSettings
from driftmark.sources.store import Store, empty_dataframe
from driftmark.sources.tables import read_table, require_columns


class IncrementalMonitor:
    """A monitor that processes its log in incremental batches against a frozen baseline.

    Each batch adds its bucket counts and metric sums to two ledgers. Both are additive, so a late row updates only
    its own period, no log row is read twice, and retries are idempotent. The Kolmogorov-Smirnov distance is not
    additive, so with `ks_distance` a third ledger stores each day's numeric values. `last_run` in both output tables
    is the ID of the last batch that contained rows for the period. `feed` names the source that assigns batch IDs.
    """

    def __init__(
        self, spark: SparkSession, settings: MonitorSettings, feed: str
    ) -> None:
        if settings.dedupe_requests:
            raise ValueError(
                "dedupe_requests is not available batch by batch; deduplicate the log as it is stored"
            )
        self.settings = settings
        self.feed = feed
        self.monitor = Monitor(spark, settings)
        self.store = Store(spark, settings.output)
        self.tables = MonitorTables(self.store)
        self._counts = Ledger(
            self.store,
            self.own_name("bucket_ledger"),
            lambda counts: self.profile.add_up(counts),
        )
        self._sums = Ledger(
            self.store, self.own_name("traffic_ledger"), self._merged_sums
        )
        self._values = Ledger(
            self.store, self.own_name("value_ledger"), lambda values: values
        )
        self._has_views = False

    @cached_property
    def profile(self) -> BaselineProfile:
        """The baseline profile, frozen when the first batch was processed."""
        monitor = self.monitor
        table = self.own_name("baseline_profile")
        approximate = self.settings.approximate_edges
        return get_or_create_profile(
            self.store,
            monitor.baseline,
            monitor.features,
            monitor.keys,
            approximate,
            table,
        )

    def own_name(self, purpose: str) -> str:
        """Return a state table or directory name that is unique to this monitor and feed within the schema."""
        return f"{self.feed}_{purpose}_{hashlib.sha256(self.settings.model_name.encode()).hexdigest()[:12]}"

    def condense(self, log: DataFrame) -> DataFrame:
        """Project a batch or streaming log to its period key, features and measures, dropping the text columns."""
        measures = struct(
            *(value.alias(metric) for metric, value in self.monitor.measures().items())
        )
        features = map(quoted, self.monitor.features.names)
        return self.monitor.log(log).select(
            *self.monitor.period_key, *features, measures.alias("_measures")
        )

    def absorb(
        self, df: DataFrame, batch_id: int, reload_days: Collection[int] = ()
    ) -> None:
        """Add the output of `condense` to the ledgers and upsert the affected periods. Batch IDs must increase.

        For `reload_days`, the batch must contain every row, including those already processed in earlier batches.
        """
        monitor = self.monitor
        measures = {
            metric: col(f"_measures.{metric}")
            for metric in df.schema["_measures"].dataType.names
        }
        sums = aggregate_traffic(df, monitor.period_key, measures).withColumn(
            "last_run", lit(batch_id)
        )
        tasks = [
            partial(self._sums.add, sums, batch_id, reload_days),
            lambda: self._counts.add(self.profile.count(df), batch_id, reload_days),
        ]
        if self.settings.ks_distance:
            tasks.append(
                partial(
                    self._values.add,
                    self._numbers(df, monitor.period_key),
                    batch_id,
                    reload_days,
                )
            )
        days, *_ = run_concurrently(self.store.spark, *tasks)

        scores = self.profile.score_counts(self._counts.totals(days, batch_id))
        if self.settings.ks_distance:
            values = self._values.totals(days, batch_id)
            scores = with_ks(
                scores, self._frozen_values, values, monitor.features, monitor.keys
            )
        traffic = compute_traffic_means(
            self._sums.totals(days, batch_id).filter(col("last_run") == batch_id)
        )
        result = build_monitor_result(
            monitor.named_scores(scores),
            monitor.named(traffic),
            self.settings.thresholds,
            ["last_run"],
        )
        self.tables.upsert(result, self.settings.model_name, days)
        post_alerts_if_wanted(self.store, self.settings, result.metrics)
        if not self._has_views:
            self.tables.create_views()
            self._has_views = True

    def rows_taken_in(self, days: Collection[int], batch_id: int) -> dict[int, int]:
        """Return the number of log rows ingested for each of `days`, up to and including `batch_id`."""
        grouped_by_day = self._sums.totals(days, batch_id).groupBy(
            period_number("metric_time")
        )
        return dict(grouped_by_day.sum("request_count").collect())

    @cached_property
    def _frozen_values(self) -> DataFrame:
        table = self.own_name("baseline_values")
        if self.store.exists(table):
            return self.store.read(table)
        return self.store.overwrite(
            table, self._numbers(self.monitor.baseline(), self.monitor.keys)
        )

    def _numbers(self, df: DataFrame, key_columns: list[str]) -> DataFrame:
        return df.select(*key_columns, *map(quoted, self.monitor.features.numeric))

    def _merged_sums(self, sums: DataFrame) -> DataFrame:
        return merge_sums(
            sums, self.monitor.period_key, F.max("last_run").alias("last_run")
        )


def run_incremental(
    spark: SparkSession,
    settings: MonitorSettings,
    landed_before: datetime | None = None,
) -> DataFrame:
    """Ingest the log rows that have landed since the last run and return the stored metrics.

    A run reads up to `landed_before` if given, otherwise to the latest visible row. Rows can become visible out of
    order, so each run also counts the older rows in the lookback window, using only their timestamps, and reloads any
    day with more rows than were ingested. The watermark is committed last, so the next run retries a failed one.
    """
    log = read_table(spark, settings.log_table)
    ingest_col = settings.columns.ingest_time
    require_columns(log, [ingest_col], settings.log_table)
    incremental = IncrementalMonitor(spark, settings, "incremental")
    progress = _Progress(incremental.store, incremental.own_name("progress"))
    watermarks = [] if progress.read_before is None else [progress.read_before]
    is_new = (
        column_at_or_after(log, ingest_col, from_micros(progress.read_before))
        if watermarks
        else column_as_instant(log, ingest_col).isNotNull()
    )
    if landed_before is not None:
        watermarks.append(to_micros(landed_before))
        log = log.filter(
            ~column_at_or_after(log, ingest_col, from_micros(max(watermarks)))
        )

    counts = count_if(~is_new).alias("old"), count_if(is_new).alias("new")
    end = (unix_micros(F.max(column_as_instant(log, ingest_col))) + 1).alias("end")
    stats = (
        incremental.monitor.log(log)
        .groupBy(period_number("metric_time").alias("day"))
        .agg(*counts, end)
        .collect()
    )
    ingested_counts = (
        incremental.rows_taken_in([row.day for row in stats], progress.runs)
        if progress.runs
        else {}
    )
    reload_days = [
        row.day for row in stats if row.old > ingested_counts.get(row.day, 0)
    ]

    # The first run always proceeds because it creates the tables.
    if reload_days or any(row.new for row in stats) or not progress.runs:
        predicate = (
            is_new | period_number(incremental.monitor.period(log)).isin(reload_days)
            if reload_days
            else is_new
        )
        incremental.absorb(
            incremental.condense(log.filter(predicate)), progress.runs + 1, reload_days
        )
        progress.record(
            max([*watermarks, *(row.end for row in stats if row.new)], default=None)
        )
    return incremental.tables.metrics()


class _Progress:
    """Persisted state: the number of completed `runs` and the exclusive ingest-time watermark, `read_before`.

    The watermark is in microseconds since the Unix epoch, or None while the log is empty.
    """

    def __init__(self, store: Store, table: str) -> None:
        self._store, self._table = store, table
        store.declare(
            table, empty_dataframe(store.spark, "run int, read_before timestamp")
        )
        latest = store.read(table).selectExpr(
            "coalesce(max(run), 0)", "unix_micros(max(read_before))"
        )
        self.runs, self.read_before = latest.first()

    def record(self, watermark: int | None) -> None:
        """Record a completed run that read up to `watermark`."""
        self.runs, self.read_before = self.runs + 1, watermark
        columns = lit(self.runs).alias("run"), from_micros(watermark).alias(
            "read_before"
        )
        self._store.append(
            self._table, self._store.spark.range(1, numPartitions=1).select(*columns)
        )
