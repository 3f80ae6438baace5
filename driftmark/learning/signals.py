"""Signals based on `HashedLogisticModel`: joint drift, hallucination risk and estimated accuracy before labels arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, floor, lit, try_divide, when

from driftmark.functions.text import is_blank
from driftmark.learning.chance import HashedLogisticModel
from driftmark.operators.feedback import get_final_verdicts
from driftmark.operators.lookup import Lookup
from driftmark.operators.quality import with_grounding, with_overconfidence
from driftmark.operators.reshape import union_all
from driftmark.settings import Features
from driftmark.sources.scratch import checkpoint

# One in every N requests is held out of training for model evaluation.
HOLD_OUT_EVERY = 5

# Fallback prediction when there is no training data.
_NEUTRAL_PROBABILITY = 0.5


def is_held_out() -> Column:
    """Check whether a row is in the holdout set. Splitting by request ID keeps duplicates from leaking across sets."""
    return col("request_id") % HOLD_OUT_EVERY == 0


def score_joint_drift(
    baseline: DataFrame, log: DataFrame, features: Features
) -> DataFrame:
    """Union both tables and add `origin`, `held_out` and `drift_score`, the probability that a row is from the log.

    The model includes pairwise interactions, so it detects shifts in the joint distribution that per-feature PSI misses.
    """
    tables = {"baseline": baseline, "log": log}
    combined_df = union_all(
        table.withColumn("origin", lit(name)) for name, table in tables.items()
    )
    combined_df = combined_df.withColumn("held_out", is_held_out())
    training_df = combined_df.filter("NOT held_out").withColumn(
        "_is_log", col("origin") == "log"
    )
    model = HashedLogisticModel.fit(
        training_df, features, "_is_log", pairs=True, effect_size=0.05
    )
    return model.with_chance(combined_df, "drift_score", _NEUTRAL_PROBABILITY)


def predict_hallucination_risk(
    log: DataFrame, reviews: DataFrame, features: Features = Features()
) -> DataFrame:
    """Return every log row with `verdict`, `held_out` and `risk`, the probability that reviewers flag a hallucination.

    The model is trained on token overlap with the context, response length and wording, and any additional `features`.
    """
    model_features = Features(
        numeric=["response_tokens", *features.numeric],
        categorical=[
            *[
                "overlap_tenths",
                "overlap_fifths",
                "hallucination_proxy",
                "overconfident_language_flag",
                "has_context",
            ],
            *features.categorical,
        ],
    )

    def with_features(df: DataFrame) -> DataFrame:
        overlap = try_divide("shared_tokens", "response_tokens")
        derived_cols = {
            "overlap_tenths": floor(overlap * 10),
            "overlap_fifths": floor(overlap * 5),
            "has_context": ~is_blank(col("retrieved_context")),
            "held_out": is_held_out(),
        }
        return with_overconfidence(with_grounding(df)).withColumns(derived_cols)

    verdicts = get_final_verdicts(reviews)
    training_df = with_features(
        verdicts.join(log.filter(~is_held_out()), ["request_id"])
    )
    training_df = checkpoint(training_df.select(*model_features.names, "verdict"))
    model = HashedLogisticModel.fit(training_df, model_features, "verdict")
    return verdicts.join(
        model.with_chance(with_features(log), "risk", _NEUTRAL_PROBABILITY),
        ["request_id"],
        "left",
    )


def estimated_accuracy(
    baseline: DataFrame, log: DataFrame, features: Features, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's observed accuracy and an estimate learned from the classifiers' errors on the baseline.

    The estimate uses `features` and the agent, but none of the log's labels. The predicted class is not a feature
    because its precision depends on the class distribution and does not transfer from the baseline. It only determines
    whether a row can be correct: a null prediction, or a class absent from the baseline labels, gets probability zero.
    """
    labels_df = baseline.filter("label IS NOT NULL").selectExpr(
        "label AS prediction", "1D AS _possible"
    )
    known_classes = Lookup(labels_df.distinct(), count=count("*"))
    is_correct = when(
        col("label").isNotNull(), col("prediction").eqNullSafe(col("label"))
    )
    model_features = Features(
        features.numeric, [*features.categorical, "agent_name"], features.null_label
    )
    training_df = known_classes.join(
        baseline.withColumn("_correct", is_correct), ["prediction"]
    )
    model = HashedLogisticModel.fit(
        training_df, model_features, "_correct", effect_size=0.3
    )
    # If no labelled row predicted a known class, all were wrong. With no labelled rows, the estimate is null.
    default = 0.0 if known_classes.measures["count"] else None
    probability = expr("_chance * coalesce(_possible, 0D)")
    return (
        model.with_chance(
            known_classes.join(log, ["prediction"], "left"), "_chance", default
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("prediction_count"),
            count(is_correct).alias("labelled_count"),
            avg(is_correct.cast("double")).alias("observed_accuracy"),
            avg(probability).alias("estimated_accuracy"),
        )
    )
