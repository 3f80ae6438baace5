"""Streaming jobs, each run by replaying its input tables in three batches with a restart between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftmark.operators.metrics import drop_unused_metrics
from driftmark.operators.reshape import named_agents
from driftmark.operators.traffic import ANSWER_METRIC
from driftmark.plans.baselines import get_or_create_profile
from driftmark.queries.standard import (
    ALL_MEASURES,
    FEATURES,
    standard_settings,
    without_lookbacks,
)
from driftmark.settings import CLASSIFICATION
from driftmark.sources.store import Store
from driftmark.sources.tables import (
    AGENT_LOG_SCHEMA,
    CLASSIFIER_LOG_SCHEMA,
    LATE_LABELS_SCHEMA,
    load,
)
from driftmark.streaming.accuracy import LabelAccuracyStream
from driftmark.streaming.dedupe import DedupeStream
from driftmark.streaming.drift import DriftStream, MonitorStream
from driftmark.streaming.quality import HourlyQualityStream, SlidingAlertStream
from driftmark.streaming.replay import Feed, replay


def stream_monitor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily agent monitor as a streaming job against the full baseline."""
    settings = without_lookbacks(standard_settings(spark, data_dir))
    job = MonitorStream(spark, settings)
    replay(job.writer, _agent_feed(spark, data_dir))
    return drop_unused_metrics(job.result(), settings.model_type).drop(
        ANSWER_METRIC, "run_date", "last_run"
    )


def stream_drift_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact prediction drift and feature drift (PSI and KS) per classifier as log records arrive."""
    settings = without_lookbacks(standard_settings(spark, data_dir, CLASSIFICATION))
    job = MonitorStream(
        spark, settings.but(per_agent=True, prediction_drift=True, ks_distance=True)
    )
    replay(job.writer, _classifier_feed(spark, data_dir))
    return job.detail().select(*ALL_MEASURES)


def stream_feature_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each classifier's daily feature PSI against its frozen baseline profile."""
    store = Store.scratch(spark, "drift_stream")
    baseline_df = named_agents(load(spark, data_dir, "classifier_baseline"))
    job = DriftStream(
        store,
        get_or_create_profile(store, lambda: baseline_df, FEATURES, ["agent_name"]),
    )
    replay(job.writer, _classifier_feed(spark, data_dir))
    return job.result()


def stream_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream hourly response quality per agent, excluding rows that arrive more than six hours late."""
    job = HourlyQualityStream(Store.scratch(spark, "quality_stream"))
    replay(job.writer, _agent_feed(spark, data_dir))
    return job.result()


def stream_sliding_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts on each agent's hallucination rate over a 24-hour sliding window."""
    job = SlidingAlertStream(Store.scratch(spark, "alert_stream"))
    replay(job.writer, _agent_feed(spark, data_dir))
    return job.result()


def stream_dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream with redelivered records into a scoring table."""
    job = DedupeStream(Store.scratch(spark, "dedupe_stream"))
    replay(job.writer, _agent_feed(spark, data_dir))
    return job.result().select(
        "request_id", "event_ts", "ingest_ts", "agent_name", "response"
    )


def stream_label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily accuracy per classifier by joining streamed predictions to labels that arrive within 72 hours."""
    job = LabelAccuracyStream(Store.scratch(spark, "accuracy_stream"))
    label_feed = Feed(
        load(spark, data_dir, "late_labels"), LATE_LABELS_SCHEMA, "labeled_ts"
    )
    replay(job.writer, _classifier_feed(spark, data_dir), label_feed)
    return job.result()


def _agent_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed(load(spark, data_dir, "agent_log"), AGENT_LOG_SCHEMA)


def _classifier_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed(load(spark, data_dir, "classifier_log"), CLASSIFIER_LOG_SCHEMA)
