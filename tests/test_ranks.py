"""Check exact deciles and the Kolmogorov-Smirnov distance against a full-sort reference implementation."""

import math
import random

import pytest

from driftmark.functions.ranges import SORT_LIMIT
from driftmark.operators.deciles import compute_exact_edges
from driftmark.operators.ks import ks_distance
from driftmark.operators.reshape import OverlappingGroups
from tests import plain_rules
from tests.support import assert_same_rows, collect_records, utc

DISTRIBUTIONS = {
    "normal": lambda rng: rng.gauss(0, 1),
    "long_tail": lambda rng: rng.lognormvariate(0, 40) * rng.choice([-1, 1]),
    "narrow": lambda rng: 1.7e9 + rng.random(),
    "nested": lambda rng: 1
    + rng.randrange(50) * 2.0 ** -rng.choice([12, 30, 52, 52, 52]),
    "hot_value": lambda rng: 5.0 if rng.random() < 0.4 else rng.uniform(4.99, 5.01),
    "extremes": lambda rng: rng.choice(
        [math.inf, -math.inf, 0.0, -0.0, 5e-324, 1.7e308, None, math.nan]
    ),
    "flag": lambda rng: float(rng.random() < 0.3),
    "constant": lambda rng: 3.0,
    "absent": lambda rng: None,
}
SCHEMA = ", ".join(f"{name} double" for name in DISTRIBUTIONS)


def sample(seed: int, size: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        tuple(sampler(rng) for sampler in DISTRIBUTIONS.values()) for _ in range(size)
    ]


def expected_edges(groups: dict[int, list[tuple]]) -> list[tuple]:
    expected = []
    for group, rows in groups.items():
        for name, column in zip(DISTRIBUTIONS, zip(*rows)):
            if values := plain_rules.sorted_valid_values(column):
                edges = plain_rules.edges(values)
                counts_below = [sum(value < edge for value in values) for edge in edges]
                expected.append((group, name, len(values), edges, counts_below))
    return expected


@pytest.mark.parametrize("sort_limit", [SORT_LIMIT, 1])
def test_exact_edges_match_values_at_decile_ranks(spark, sort_limit):
    groups = {size: sample(size, size) for size in (1, 2, 9, 10, 11, 1500)}
    df = spark.createDataFrame(
        [(size, *row) for size, rows in groups.items() for row in rows],
        f"g int, {SCHEMA}",
    )
    edges = compute_exact_edges(df, list(DISTRIBUTIONS), ["g"], sort_limit=sort_limit)
    assert_same_rows(edges, expected_edges(groups))


def test_exact_edges_are_computed_per_overlapping_group(spark):
    days = {day: sample(day, 60) for day in range(4)}
    df = spark.createDataFrame(
        [(day, *row) for day, rows in days.items() for row in rows],
        f"day int, {SCHEMA}",
    )
    groups = OverlappingGroups("since", list(days), ["day"], "day >= since")
    edges = compute_exact_edges(
        df, list(DISTRIBUTIONS), ["since"], groups, sort_limit=20
    )
    assert_same_rows(
        edges,
        expected_edges(
            {start: sum((days[d] for d in range(start, 4)), []) for start in days}
        ),
    )


@pytest.mark.parametrize(
    ("tolerance", "sort_limit"),
    [(0.0, SORT_LIMIT), (0.0, 3), (0.02, SORT_LIMIT), (0.02, 3)],
)
def test_ks_distance_matches_reference_within_tolerance(spark, tolerance, sort_limit):
    baseline = sample(0, 700)
    days = {
        utc(f"2025-03-0{day}"): sample(day, size)
        for day, size in enumerate([1, 7, 900], start=1)
    }
    days[utc("2025-03-09")] = baseline
    log_rows = [(day, *row) for day, rows in days.items() for row in rows]
    log = spark.createDataFrame(log_rows, f"metric_time timestamp, {SCHEMA}")
    actual = collect_records(
        ks_distance(
            spark.createDataFrame(baseline, SCHEMA),
            log,
            list(DISTRIBUTIONS),
            tolerance,
            sort_limit,
        )
    )

    samples = {
        (day, name): (
            plain_rules.sorted_valid_values(log_values),
            plain_rules.sorted_valid_values(baseline_values),
        )
        for day, rows in days.items()
        for name, log_values, baseline_values in zip(
            DISTRIBUTIONS, zip(*rows), zip(*baseline)
        )
    }
    assert len(actual) == sum(all(pair) for pair in samples.values())
    for row in actual:
        log_values, baseline_values = samples[row["metric_time"], row["feature_name"]]
        assert (row["value_count"], row["baseline_count"]) == (
            len(log_values),
            len(baseline_values),
        )
        assert (
            -1e-12
            <= plain_rules.ks(log_values, baseline_values) - row["ks"]
            <= tolerance + 1e-12
        ), row
