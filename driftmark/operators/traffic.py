"""Request volume, response quality and predictive performance metrics per period.

Each metric is the mean of a per-row measure. Means are stored as sums and counts so that partial aggregates can be
merged exactly across hours, agents or batches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, length, lit, when

from driftmark.functions.text import CERTAINTY_PHRASES, is_overconfident, is_supported
from driftmark.functions.values import column
from driftmark.settings import CLASSIFICATION, LLM_AGENT, REGRESSION, Columns

QUALITY_METRICS = (
    "avg_response_length",
    "hallucination_rate_proxy",
    "overconfidence_rate",
)
PERFORMANCE_METRICS = {CLASSIFICATION: "accuracy", REGRESSION: "mae"}
METRICS = (*QUALITY_METRICS, *PERFORMANCE_METRICS.values())

# Only computed for agents that log expected answers; otherwise the column is absent from the output tables.
ANSWER_METRIC = "answer_overlap_rate"


def get_measured_columns(model_type: str, columns: Columns) -> list[str]:
    """Return the log columns that `row_measures` reads."""
    if model_type == LLM_AGENT:
        return [
            name
            for name in (columns.response, columns.context, columns.expected_answer)
            if name is not None
        ]
    return (
        [columns.prediction, columns.label] if model_type in PERFORMANCE_METRICS else []
    )


def row_measures(
    model_type: str,
    columns: Columns = Columns(),
    ignore_unlabelled: bool = False,
    certainty_phrases: Sequence[str] = CERTAINTY_PHRASES,
) -> dict[str, Column]:
    """Build the per-row expression for each metric. Inapplicable metrics are null, which aggregation ignores."""
    measures = dict.fromkeys(METRICS, lit(None))
    if model_type == LLM_AGENT:
        response = column(columns.response)
        measures["avg_response_length"] = length(response)
        measures["overconfidence_rate"] = is_overconfident(response, certainty_phrases)
        if columns.context is not None:
            measures["hallucination_rate_proxy"] = ~is_supported(
                response, column(columns.context)
            )
        if columns.expected_answer is not None:
            expected_answer = column(columns.expected_answer)
            measures[ANSWER_METRIC] = when(
                expected_answer.isNotNull(), is_supported(response, expected_answer)
            )
    elif model_type == CLASSIFICATION:
        is_correct = column(columns.prediction) == column(columns.label)
        measures["accuracy"] = (
            is_correct if ignore_unlabelled else coalesce(is_correct, lit(False))
        )
    elif model_type == REGRESSION:
        prediction = column(columns.prediction)
        label = column(columns.label)
        measures["mae"] = F.abs(
            prediction.try_cast("double") - label.try_cast("double")
        )
    return {metric: measure.cast("double") for metric, measure in measures.items()}


def aggregate_traffic(
    log: DataFrame, group_cols: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Compute `request_count` and the sum and count of each `row_measures` expression per group."""
    agg_exprs = [
        expr(f"{agg}({metric}) AS {metric}_{agg}")
        for metric in measures
        for agg in ("sum", "count")
    ]
    return (
        log.withColumns(dict(measures))
        .groupBy(*group_cols)
        .agg(count("*").alias("request_count"), *agg_exprs)
    )


def merge_sums(
    sums_df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Roll up `aggregate_traffic` output into coarser groups, also computing any `extra_aggs`."""
    return sums_df.groupBy(*group_cols).agg(
        *(expr(f"sum({name}) AS {name}") for name in _get_additive_columns(sums_df)),
        *extra_aggs,
    )


def compute_traffic_means(sums_df: DataFrame) -> DataFrame:
    """Replace each metric's sum and count with its mean, keeping `request_count` and all other columns."""
    passthrough_cols = [
        name for name in sums_df.columns if name not in _get_additive_columns(sums_df)
    ]
    mean_exprs = [
        f"try_divide({metric}_sum, {metric}_count) AS {metric}"
        for metric in _get_metric_names(sums_df)
    ]
    return sums_df.selectExpr(*passthrough_cols, "request_count", *mean_exprs)


def _get_metric_names(sums_df: DataFrame) -> list[str]:
    return [
        metric
        for metric in (*METRICS, ANSWER_METRIC)
        if f"{metric}_sum" in sums_df.columns
    ]


def _get_additive_columns(sums_df: DataFrame) -> list[str]:
    return [
        "request_count",
        *(
            f"{metric}_{agg}"
            for metric in _get_metric_names(sums_df)
            for agg in ("sum", "count")
        ),
    ]
