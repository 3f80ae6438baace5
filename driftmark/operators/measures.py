"""Drift measures beyond input feature PSI: prediction drift and the Kolmogorov-Smirnov distance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from driftmark.operators.ks import ks_distance
from driftmark.operators.metrics import PREDICTION
from driftmark.operators.profile import NUMERIC
from driftmark.settings import CLASSIFICATION, REGRESSION, Features

# Model output is copied to one of these columns and scored as an extra feature in the same scans.
PREDICTION_COLUMNS = {
    REGRESSION: "_predicted_value",
    CLASSIFICATION: "_predicted_class",
}


def with_prediction_feature(features: Features, model_type: str) -> Features:
    """Add the model type's `PREDICTION_COLUMNS` entry, if any, to the features."""
    if model_type not in PREDICTION_COLUMNS:
        return features
    feature_type = "numeric" if model_type == REGRESSION else "categorical"
    return replace(
        features,
        **{
            feature_type: [
                *getattr(features, feature_type),
                PREDICTION_COLUMNS[model_type],
            ]
        },
    )


def rename_prediction_scores(scores: DataFrame, name: Column) -> DataFrame:
    """Relabel the scores of `PREDICTION_COLUMNS` with the log's column `name` and the prediction feature type."""
    is_prediction = col("feature_name").isin(*PREDICTION_COLUMNS.values())
    overrides = {"feature_name": name, "feature_type": lit(PREDICTION)}
    return scores.withColumns(
        {
            key: when(is_prediction, value).otherwise(col(key))
            for key, value in overrides.items()
        }
    )


def with_ks(
    scores: DataFrame,
    baseline: DataFrame,
    log: DataFrame,
    features: Features,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the exact `ks` distance of numeric features. Features with too few bin edges for a `psi` still get a row."""
    join_keys = [*keys, "metric_time", "feature_name", "feature_type"]
    distances = ks_distance(baseline, log, features.numeric, keys=keys).withColumn(
        "feature_type", lit(NUMERIC)
    )
    return scores.join(distances.select(*join_keys, "ks"), join_keys, "full")
