"""Response quality queries for LLM agents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftmark.operators import quality
from driftmark.operators.change_points import segment_by_change_points
from driftmark.operators.drilldown import find_worst_slices
from driftmark.operators.feedback import get_final_verdicts
from driftmark.operators.reshape import named_agents, with_period
from driftmark.queries.standard import (
    ACCOUNT,
    AGENT_PERIOD,
    CATEGORICAL_FEATURES,
    load_agent_texts,
)
from driftmark.sources.tables import load


def grounding_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each response as grounded in its context or as a likely hallucination, and include its token counts."""
    return quality.with_grounding(load_agent_texts(spark, data_dir)).select(
        "request_id",
        "event_ts",
        "response_tokens",
        "shared_tokens",
        "is_grounded_proxy",
        "hallucination_proxy",
    )


def overconfidence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length and overconfident language flag of each response."""
    flagged_df = quality.with_overconfidence(load(spark, data_dir, "agent_log"))
    return flagged_df.select(
        "request_id", "event_ts", "response_length", "overconfident_language_flag"
    )


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily request count, average response length, hallucination rate and overconfidence rate per agent."""
    sums_df = quality.quality_sums(
        with_period(load_agent_texts(spark, data_dir)), AGENT_PERIOD
    )
    return quality.quality_rates(sums_df, AGENT_PERIOD)


def quality_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a response quality cube over agent, channel and day, so dashboards can filter on any combination."""
    dimensions = ["agent_name", "feature_cat_1", "metric_time"]
    return quality.quality_cube(
        with_period(load_agent_texts(spark, data_dir)), dimensions
    )


def answer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's daily answer overlap rate, over the requests that have an expected answer."""
    return quality.answer_overlap(
        with_period(load(spark, data_dir, "agent_log")), AGENT_PERIOD
    )


def response_vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure prediction drift for text as the daily PSI of response tokens against the baseline."""
    baseline_df = load(spark, data_dir, "agent_baseline")
    log_df = load_agent_texts(spark, data_dir)
    scores_df = quality.vocabulary_drift(baseline_df, with_period(log_df))
    return scores_df.selectExpr(
        "metric_time",
        "bucket_count AS distinct_tokens",
        "new_buckets AS new_tokens",
        "psi",
    )


def grounding_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hallucination proxy's precision and recall against human reviews at thresholds from 5% to 100%."""
    verdicts_df = get_final_verdicts(load(spark, data_dir, "response_reviews"))
    return quality.sweep_thresholds(
        verdicts_df.join(load(spark, data_dir, "agent_log"), ["request_id"])
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten suspected hallucinations per agent and day for human review."""
    return quality.build_review_queue(
        with_period(named_agents(load(spark, data_dir, "agent_log"))), AGENT_PERIOD
    )


def unsupported_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty response tokens most often missing from the retrieved context, per agent."""
    return quality.find_unsupported_terms(
        named_agents(load_agent_texts(spark, data_dir)), ["agent_name"]
    )


def hallucination_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each agent's history at the change points in its hallucination rate."""
    return segment_by_change_points(
        quality.hourly_grounding(load_agent_texts(spark, data_dir))
    )


def worst_slice_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down by agent, channel, topic and account to find where each day's ungrounded responses concentrate."""
    return find_worst_slices(
        with_period(load_agent_texts(spark, data_dir)),
        ["agent_name", *CATEGORICAL_FEATURES, ACCOUNT],
    )
