"""Change point detection for agent hallucination rates."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_seconds

# Splits whose gains are within this tolerance are treated as tied, and the earliest is chosen.
_TIE_TOLERANCE = 1e-9


def segment_by_change_points(hourly: DataFrame, min_gain: float = 5.0) -> DataFrame:
    """Split each agent's `hourly_grounding` series into constant-rate segments using binary segmentation.

    A segment is split at the point with the highest log-likelihood gain, provided the gain exceeds `min_gain`.
    The search runs on one row per agent and hour, so its input size is independent of traffic volume.
    """

    def neg_log_likelihood(requests: np.ndarray, ungrounded: np.ndarray) -> np.ndarray:
        outcomes = np.stack([ungrounded, requests - ungrounded])
        return -(outcomes * np.log(np.maximum(outcomes, 1) / requests)).sum(axis=0)

    def find_best_split(counts: np.ndarray) -> int | None:
        if len(counts) < 2:
            return None
        cumulative = counts.cumsum(axis=0)
        total, left = cumulative[-1], cumulative[:-1]
        gains = (
            neg_log_likelihood(*total)
            - neg_log_likelihood(*left.T)
            - neg_log_likelihood(*(total - left).T)
        )
        return (
            int(np.argmax(gains >= gains.max() - _TIE_TOLERANCE)) + 1
            if gains.max() > min_gain
            else None
        )

    def assign_segments(agent_pdf: pd.DataFrame) -> pd.DataFrame:
        agent_pdf = agent_pdf.sort_values("hour")
        counts = agent_pdf[["request_count", "ungrounded_count"]].to_numpy()
        segment_ids = np.zeros(len(counts), dtype=np.int64)
        pending = [(0, len(counts))]
        while pending:
            start, end = pending.pop()
            if (split := find_best_split(counts[start:end])) is not None:
                segment_ids[start + split : end] = start + split
                pending += [(start, start + split), (start + split, end)]
        return agent_pdf.assign(stretch=segment_ids)

    series = hourly.selectExpr(
        "agent_name",
        "unix_seconds(metric_time) AS hour",
        "request_count",
        "ungrounded_count",
        "0L AS stretch",
    )
    segmented = series.groupBy("agent_name").applyInPandas(
        assign_segments, series.schema
    )
    return (
        segmented.groupBy("agent_name", "stretch")
        .agg(
            timestamp_seconds(F.min("hour")).alias("first_hour"),
            timestamp_seconds(F.max("hour")).alias("last_hour"),
            F.sum("request_count").alias("request_count"),
            (F.sum("ungrounded_count") / F.sum("request_count")).alias(
                "hallucination_rate_proxy"
            ),
        )
        .drop("stretch")
    )
