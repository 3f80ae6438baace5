"""Test the iterative diagnostics against brute-force, row-level reference implementations."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from driftmark.operators.change_points import segment_by_change_points
from driftmark.operators.reshape import with_period
from driftmark.operators.reweighting import reweighted_accuracy
from driftmark.queries import performance, quality
from driftmark.queries.standard import CATEGORICAL_FEATURES, load_baseline_and_log
from driftmark.settings import CLASSIFICATION, Features
from tests import plain_rules
from tests.support import assert_same_rows, table_records, utc


@pytest.fixture(params=["odd_dir", "given_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def reference_segments(hours: list[tuple]) -> list[tuple]:
    """Run binary segmentation on (hour, row flags) pairs and return (first hour, last hour, count, rate) tuples."""

    def flatten_flags(segment: list[tuple]) -> list[bool]:
        return [flag for _, hour_flags in segment for flag in hour_flags]

    def compute_cost(segment: list[tuple]) -> float:
        flag_counts = Counter(flatten_flags(segment))
        return -sum(
            count * math.log(count / flag_counts.total())
            for count in flag_counts.values()
        )

    gains = {
        split: compute_cost(hours)
        - compute_cost(hours[:split])
        - compute_cost(hours[split:])
        for split in range(1, len(hours))
    }
    best_gain = max(gains.values(), default=0)
    if best_gain <= 5:
        return [
            (
                hours[0][0],
                hours[-1][0],
                len(flatten_flags(hours)),
                sum(flatten_flags(hours)) / len(flatten_flags(hours)),
            )
        ]
    split = min(split for split, gain in gains.items() if gain >= best_gain - 1e-9)
    return reference_segments(hours[:split]) + reference_segments(hours[split:])


def test_change_points_match_reference(spark, folder):
    expected = []
    for agent, rows in plain_rules.group_dated_rows(
        table_records(folder, "agent_log"), lambda row: row["agent_name"]
    ).items():
        hourly_groups = sorted(
            plain_rules.group_dated_rows(rows, plain_rules.hour_of).items()
        )
        hourly_flags = [
            (hour, list(map(plain_rules.is_ungrounded, hour_rows)))
            for hour, hour_rows in hourly_groups
        ]
        expected += [
            (agent, *segment)
            for segment in reference_segments(hourly_flags)
            if agent is not None
        ]
    assert_same_rows(quality.hallucination_change_points(spark, folder), expected)


def test_detects_change_points_at_incident_start_and_end(spark):
    hours = [utc(f"2025-03-24T{hour:02}:00") for hour in range(9)]
    counts = [("a", hour, 100, 60 if 3 <= hour.hour < 6 else 0) for hour in hours]
    schema = "agent_name string, metric_time timestamp, request_count long, ungrounded_count long"
    hourly_df = spark.createDataFrame(counts, schema)
    expected = [
        ("a", hours[start], hours[start + 2], 300, rate)
        for start, rate in [(0, 0.0), (3, 0.6), (6, 0.0)]
    ]
    assert_same_rows(segment_by_change_points(hourly_df), expected)


def reference_drill_down(rows: list[dict], columns: list[str]) -> list[tuple]:
    """Return the greedy drill-down steps from a slice as (column, value, row count, ungrounded count) tuples."""
    ungrounded_rate = Fraction(sum(row["ungrounded"] for row in rows), len(rows))
    excess = Counter()
    for row in rows:
        for column_index, column in enumerate(columns):
            if row[column] is not None:
                excess[column_index, row[column]] += row["ungrounded"] - ungrounded_rate
    if not +excess:
        return []
    column_index, value = min(
        excess, key=lambda candidate: (-excess[candidate], candidate)
    )
    column = columns[column_index]
    slice_rows = [row for row in rows if row[column] == value]
    step = column, value, len(slice_rows), sum(row["ungrounded"] for row in slice_rows)
    return [
        step,
        *reference_drill_down(
            slice_rows, [other for other in columns if other != column]
        ),
    ]


def test_drilldown_matches_reference(spark, folder):
    log_rows = [
        {**row, "ungrounded": plain_rules.is_ungrounded(row)}
        for row in table_records(folder, "agent_log")
    ]
    columns = ["agent_name", "feature_cat_1", "feature_cat_2", "feature_cat_3"]
    expected = [
        (day, depth, *step)
        for day, rows in plain_rules.group_dated_rows(
            log_rows, plain_rules.day_of
        ).items()
        for depth, step in enumerate(reference_drill_down(rows, columns), start=1)
    ]
    assert_same_rows(quality.worst_slice_drilldown(spark, folder), expected)


def raked_accuracies(data_dir: str, sweeps: int) -> list[tuple]:
    """Return each day's row count and expected accuracy by raking per-row baseline weights to its marginals."""
    baseline = table_records(data_dir, "classifier_baseline")
    edges = plain_rules.edges(row["feature_2"] for row in baseline)

    def assign_buckets(row: dict) -> tuple:
        has_bin = len(edges) >= 3 and plain_rules.sorted_valid_values(
            [row["feature_2"]]
        )
        categories = (
            "NULL" if row[name] is None else row[name] for name in CATEGORICAL_FEATURES
        )
        return *categories, (
            plain_rules.bin_index(row["feature_2"], edges) if has_bin else None
        )

    labelled_rows = [
        (assign_buckets(row), row["prediction"] == row["label"])
        for row in baseline
        if row["label"] is not None
    ]
    daily_accuracies = []
    for day, rows in plain_rules.group_dated_rows(
        table_records(data_dir, "classifier_log"), plain_rules.day_of
    ).items():
        target_marginals = [Counter(axis) for axis in zip(*map(assign_buckets, rows))]
        weights = [1.0] * len(labelled_rows)
        for axis in [0, 1, 2] * sweeps:
            current_marginal = Counter()
            for (cell, _), weight in zip(labelled_rows, weights):
                current_marginal[cell[axis]] += weight
            scale_factors = {
                bucket: target_marginals[axis][bucket] / total if total else 0
                for bucket, total in current_marginal.items()
            }
            weights = [
                weight * scale_factors[cell[axis]]
                for (cell, _), weight in zip(labelled_rows, weights)
            ]
        correct_weight = sum(
            weight
            for (_, is_correct), weight in zip(labelled_rows, weights)
            if is_correct
        )
        daily_accuracies.append(
            (day, len(rows), correct_weight / sum(weights) if any(weights) else None)
        )
    return daily_accuracies


def test_reweighted_accuracy_matches_reference(spark, folder):
    assert_same_rows(
        performance.reweighted_accuracy(spark, folder),
        raked_accuracies(folder, sweeps=20),
    )


def test_reweighted_accuracy_matches_reference_above_task_cell_limit(spark, odd_dir):
    baseline_df, log_df = load_baseline_and_log(spark, odd_dir, CLASSIFICATION)
    features = Features(["feature_2"], CATEGORICAL_FEATURES)
    result = reweighted_accuracy(
        baseline_df, with_period(log_df), features, sweeps=2, task_cell_limit=0
    )
    assert_same_rows(result, raked_accuracies(odd_dir, sweeps=2))
