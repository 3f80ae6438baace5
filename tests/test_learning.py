"""Tests for the model-based signals, evaluated on held-out data."""

import random

import pandas as pd
import pytest
from pyspark.sql.functions import col

from driftmark.learning import signals
from driftmark.queries.standard import FEATURES, load_baseline_and_log
from driftmark.settings import CLASSIFICATION, Features
from driftmark.sources.tables import load
from tests.support import assert_same_rows, collect_records


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    rank_sum = scores.rank(na_option="top")[labels].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_joint_drift_outperforms_best_single_feature(spark, large_dir):
    scored = signals.score_joint_drift(
        *load_baseline_and_log(spark, large_dir, CLASSIFICATION), FEATURES
    )
    held_out = pd.DataFrame(collect_records(scored.where("held_out")))
    is_log = held_out["origin"] == "log"
    best_feature_auc = max(
        0.5 + abs(area_under_roc(held_out[name], is_log) - 0.5)
        for name in FEATURES.numeric
    )
    assert area_under_roc(held_out["drift_score"], is_log) > best_feature_auc + 0.01


def test_scores_are_independent_of_request_ids(spark):
    def compute_scores(id_expr: str):
        def make_df(shift: int):
            columns = (
                f"{id_expr} AS request_id",
                f"id % 7 + {shift} AS x",
                "'a' AS agent_name",
            )
            outcome_columns = (
                "'yes' AS prediction",
                "if(id % 10 > 0, 'yes', 'no') AS label",
            )
            return spark.range(0, 3000, 1, 1).selectExpr(*columns, *outcome_columns)

        drift = (
            signals.score_joint_drift(make_df(0), make_df(2), Features(["x"]))
            .select("x", "drift_score")
            .distinct()
        )
        (accuracy,) = collect_records(
            signals.estimated_accuracy(
                make_df(0), make_df(0), Features(["x"]), ["agent_name"]
            )
        )
        assert accuracy["estimated_accuracy"] == pytest.approx(0.9, abs=0.001)
        return drift

    assert_same_rows(compute_scores("id"), compute_scores("id % 5"))


def test_joint_drift_handles_high_cardinality_categories(spark):
    def make_df(prefix: str):
        return spark.range(30_000).selectExpr(
            "id AS request_id", f"concat('{prefix}', id DIV 50) AS account"
        )

    scored = signals.score_joint_drift(
        make_df("old"), make_df("new"), Features(categorical=["account"])
    )
    held_out = pd.DataFrame(collect_records(scored.where("held_out")))
    assert (
        held_out["account"].nunique() == 1200
        and area_under_roc(held_out["drift_score"], held_out["origin"] == "log") > 0.95
    )


def test_joint_drift_is_detected_without_marginal_drift(spark):
    def make_df(sign: int):
        return spark.range(4000).selectExpr(
            "id AS request_id", "sin(id) AS x", f"{sign} * sin(id) AS y"
        )

    scored = signals.score_joint_drift(make_df(1), make_df(-1), Features(["x", "y"]))
    held_out = pd.DataFrame(collect_records(scored.where("held_out")))
    assert area_under_roc(held_out["drift_score"], held_out["origin"] == "log") > 0.95


def test_hallucination_risk_outperforms_rule_based_proxy(spark, large_dir):
    scored = signals.predict_hallucination_risk(
        load(spark, large_dir, "agent_log"), load(spark, large_dir, "response_reviews")
    )
    reviewed = scored.where("verdict IS NOT NULL").selectExpr(
        "held_out", "double(verdict)", "hallucination_proxy", "risk"
    )
    reviewed_pdf = pd.DataFrame(collect_records(reviewed))
    training = reviewed_pdf[~reviewed_pdf["held_out"]]
    held_out = reviewed_pdf[reviewed_pdf["held_out"]]
    proxy_risk = held_out["hallucination_proxy"].map(
        training.groupby("hallucination_proxy")["verdict"].mean()
    )
    model_brier_score = ((held_out["risk"] - held_out["verdict"]) ** 2).mean()
    proxy_brier_score = ((proxy_risk - held_out["verdict"]) ** 2).mean()
    assert model_brier_score < proxy_brier_score - 0.01


def test_held_out_labels_do_not_leak_into_risk_scores(spark, odd_dir):
    log = load(spark, odd_dir, "agent_log")
    reviews = load(spark, odd_dir, "response_reviews")
    flipped = reviews.withColumn(
        "hallucinated", col("hallucinated") != signals.is_held_out()
    )
    risks = [
        signals.predict_hallucination_risk(log, df).select("request_id", "risk")
        for df in (reviews, flipped)
    ]
    assert_same_rows(*risks)


def test_estimated_accuracy_matches_observed_under_covariate_shift(spark):
    def make_df(shift: int):
        df = spark.range(0, 20_000, 1, 2).selectExpr(
            "id", f"randn(1) + {shift} AS risk", "rand(2) AS luck"
        )
        label_expr = "if(luck < 1 / (1 + exp(0.7 * risk - 2.3)), 'yes', 'no') AS label"
        return df.selectExpr(
            "id AS request_id",
            "risk",
            "'a' AS agent_name",
            "'yes' AS prediction",
            label_expr,
        )

    (result,) = collect_records(
        signals.estimated_accuracy(
            make_df(0), make_df(2), Features(["risk"]), ["agent_name"]
        )
    )
    assert result["estimated_accuracy"] == pytest.approx(
        result["observed_accuracy"], abs=0.03
    )


def test_estimated_accuracy_matches_observed_when_segment_mix_changes(spark):
    def make_df(seed: int, hard_fraction: float):
        columns = (
            f"if(rand({seed}) < {hard_fraction}, 'hard', 'easy') AS plan",
            f"rand({seed + 10}) AS size",
        )
        df = spark.range(0, 20_000, 1, 2).selectExpr(
            "1 AS request_id", *columns, f"rand({seed + 20}) AS luck"
        )
        label_expr = "if(luck < if(plan = 'hard', 0.6, 0.95) - if(size > 0.8, 0.2, 0), 'yes', 'no') AS label"
        return df.selectExpr(
            "*", "'a' AS agent_name", "'yes' AS prediction", label_expr
        )

    features = Features(["size"], ["plan"])
    (result,) = collect_records(
        signals.estimated_accuracy(
            make_df(1, 0.1), make_df(101, 0.8), features, ["agent_name"]
        )
    )
    assert result["estimated_accuracy"] == pytest.approx(
        result["observed_accuracy"], abs=0.02
    )
