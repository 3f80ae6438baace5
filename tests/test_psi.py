"""Tests for the population stability index (PSI) and baseline profiles."""

import random
from collections import Counter

import pytest

from driftmark.operators.profile import BaselineProfile
from driftmark.operators.psi import compute_psi, with_shares
from driftmark.operators.reshape import named_agents, with_period
from driftmark.queries.standard import FEATURES, load_baseline_and_log
from driftmark.settings import Features
from tests import plain_rules
from tests.support import assert_same_rows, collect_records, utc

DAY = utc("2025-03-24")


def scores(spark, cases: dict[str, tuple[dict, dict]]) -> dict[str, float]:
    """Compute the PSI for each case from its (current, baseline) bucket counts."""
    rows = [
        (name, period, str(bucket), count)
        for name, histograms in cases.items()
        for period, histogram in zip((DAY, None), histograms)
        for bucket, count in histogram.items()
    ]
    counts = spark.createDataFrame(
        rows, "name string, metric_time timestamp, bucket string, row_count long"
    )
    return {
        row["name"]: row["psi"]
        for row in collect_records(compute_psi(with_shares(counts, ["name"]), ["name"]))
    }


def test_psi_matches_known_values(spark):
    actual = scores(
        spark,
        {
            "equal": ({"a": 1, "b": 2, "c": 4}, {"a": 3, "b": 6, "c": 12}),
            "disjoint": ({"a": 5}, {"b": 5}),
            "no_baseline": ({"a": 5}, {}),
            "under_the_floor": ({"a": 10**9}, {"a": 10**9, "b": 1}),
            "no_period": ({}, {"a": 5}),
        },
    )
    assert actual.pop("equal") == 0.0
    assert actual == pytest.approx(
        {"disjoint": 27.630993, "no_baseline": 13.815497, "under_the_floor": 0},
        abs=1e-6,
    )


@pytest.mark.parametrize("spread_out", [False, True])
def test_psi_matches_reference_on_random_distributions(spark, request, spread_out):
    if spread_out:
        request.getfixturevalue("nothing_is_small")
    rng = random.Random(5)
    samples = {
        f"case_{i}": [
            rng.choices(range(rng.randrange(1, 40)), k=rng.randrange(1, 80))
            for _ in range(2)
        ]
        for i in range(60)
    }
    actual = scores(
        spark, {name: tuple(map(Counter, pair)) for name, pair in samples.items()}
    )
    assert actual == pytest.approx(
        {name: plain_rules.psi(*pair) for name, pair in samples.items()}, abs=1e-10
    )
    assert min(actual.values()) >= 0


def test_numeric_nulls_are_excluded_and_categorical_nulls_are_bucketed(spark):
    schema = "metric_time timestamp, `size.kb` double, flag double, kind string"
    baseline = spark.createDataFrame(
        [(None, float(n), n % 2 + 0.0, "NULL") for n in range(20)], schema
    )
    log = spark.createDataFrame(
        [(DAY, None, 1.0, None), (utc("2025-03-25"), 3.0, 1.0, "NULL")], schema
    )
    actual = BaselineProfile.build(
        baseline, Features(["size.kb", "flag"], ["kind"])
    ).score(log)
    size_psi = plain_rules.psi(
        [3], [plain_rules.bin_index(n, plain_rules.edges(range(20))) for n in range(20)]
    )
    expected = [
        (DAY, "kind", 0.0),
        (utc("2025-03-25"), "kind", 0.0),
        (utc("2025-03-25"), "size.kb", size_psi),
    ]
    assert_same_rows(actual.select("metric_time", "feature_name", "psi"), expected)


def test_custom_null_label_separates_nulls_from_literal_null_string(spark):
    schema = "metric_time timestamp, kind string"
    baseline, log = (
        spark.createDataFrame([(DAY, kind)], schema) for kind in ("NULL", None)
    )
    (row,) = collect_records(
        BaselineProfile.build(
            baseline, Features(categorical=["kind"], null_label="(none)")
        ).score(log)
    )
    assert (row["new_buckets"], row["absent_buckets"]) == (1, 1)


def test_persisted_profile_scores_match_original(spark, odd_dir, store):
    baseline, log = map(named_agents, load_baseline_and_log(spark, odd_dir))
    original = BaselineProfile.build(baseline, FEATURES, ["agent_name"])
    reloaded = BaselineProfile.from_table(
        store.overwrite("profile", original.to_table()), FEATURES, ["agent_name"]
    )
    assert_same_rows(reloaded.score(with_period(log)), original.score(with_period(log)))


def test_pooled_and_per_agent_psi_match_when_features_exceed_codegen_limit(spark):
    features = Features([f"sensor_{i}" for i in range(120)])

    def make_df(num_rows: int):
        feature_exprs = (
            f"id % {i + 2} AS {name}" for i, name in enumerate(features.numeric)
        )
        df = spark.range(num_rows, numPartitions=2).selectExpr(
            "'a' AS agent_name", *feature_exprs
        )
        return df.selectExpr("*", "timestamp_seconds(0) AS metric_time")

    pooled, per_agent = (
        BaselineProfile.build(make_df(300), features, keys)
        .score(make_df(70))
        .select("feature_name", "psi")
        for keys in ([], ["agent_name"])
    )
    assert pooled.count() == len(features.numeric) - 1
    assert_same_rows(per_agent, pooled)
