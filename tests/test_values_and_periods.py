"""Tests for numeric parsing, binning, period assignment and status thresholds."""

import math
from datetime import date

from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, TimestampNTZType

from driftmark.functions.periods import (
    as_instant,
    start_of_day,
    period_number,
    period_start,
)
from driftmark.functions.ranges import log_band
from driftmark.functions.scores import threshold_status, worst_status
from driftmark.functions.values import as_number, bin_name, bin_number
from tests.support import evaluate, collect_rows, utc


def test_as_number_parses_only_plain_numeric_strings(spark):
    valid = {" 2.5 ": 2.5, "+3": 3.0, "-.5": -0.5, "7.": 7.0, "1E-2": 0.01}
    invalid = [
        "",
        "n/a",
        "NaN",
        "Infinity",
        "4,5",
        "1d",
        "0x10",
        "1 2",
        "1e",
        ".",
        "5\n",
        "\u0663",
        None,
    ]
    parsed = evaluate(
        spark, lambda text: as_number(text, StringType()), "string", [*valid, *invalid]
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_bins_are_left_closed_and_last_bin_includes_upper_edge(spark):
    values = [0.9, 1.0, 1.9, 2.0, 4.0, 4.1, math.inf, -math.inf]
    df = spark.createDataFrame(
        [(value, [1.0, 2.0, 4.0]) for value in values], "x double, edges array<double>"
    )
    names = [
        name
        for (name,) in df.withColumn("bin", bin_number("x", "edges"))
        .select(bin_name("bin"))
        .collect()
    ]
    assert names == [
        "unknown",
        "bin_1",
        "bin_1",
        "bin_2",
        "bin_2",
        "unknown",
        "unknown",
        "unknown",
    ]


def test_log_band_preserves_order_across_full_double_range(spark):
    positive = [5e-324, 1e-300, 0.5, 1.0, 2.0, 1e300, 1.7976931348623157e308, math.inf]
    ascending = [*(-value for value in reversed(positive)), 0.0, *positive]
    bands = evaluate(spark, lambda _: log_band("value"), "double", ascending)
    assert bands == sorted(set(bands))


def test_pre_epoch_timestamps_are_floored_to_start_of_day(spark):
    times = [utc("1969-12-31T23:59:59.999999"), utc("1970-01-01T00:00"), None]
    assert evaluate(spark, period_start, "timestamp", times) == [
        utc("1969-12-31"),
        utc("1970-01-01"),
        None,
    ]
    assert evaluate(spark, period_number, "timestamp", times) == [-1, 0, None]


def test_dst_start_day_has_23_hours(spark):
    times = [
        utc("2025-03-29T22:59"),
        utc("2025-03-29T23:00"),
        utc("2025-03-30T21:59"),
        utc("2025-03-30T22:00"),
    ]
    starts = evaluate(
        spark,
        lambda time: period_start(time, "day", "Europe/Berlin"),
        "timestamp",
        times,
    )
    assert starts == [utc("2025-03-28T23:00"), times[1], times[1], times[3]]
    assert collect_rows(
        spark.range(1).select(
            start_of_day(date(2025, 3, 31), "Europe/Berlin", days_back=1)
        )
    ) == [(times[1],)]


def test_repeated_hour_at_dst_end_maps_to_two_periods(spark):
    times = [utc("2024-11-03T05:30"), utc("2024-11-03T06:30")]
    starts = evaluate(
        spark,
        lambda time: period_start(time, "hour", "America/New_York"),
        "timestamp",
        times,
    )
    assert starts == [utc("2024-11-03T05:00"), utc("2024-11-03T06:00")]


def test_hourly_periods_respect_half_hour_utc_offset(spark):
    starts = evaluate(
        spark,
        lambda time: period_start(time, "hour", "Asia/Kolkata"),
        "timestamp",
        [utc("2025-01-01")],
    )
    assert starts == [utc("2024-12-31T23:30")]


def test_timestamp_ntz_is_treated_as_utc_during_session_dst_gap(spark):
    def parse_timestamp(text):
        return as_instant(text.cast("timestamp_ntz"), TimestampNTZType())

    assert evaluate(
        spark, parse_timestamp, "string", ["2025-03-09 02:30:00.000001"]
    ) == [utc("2025-03-09T02:30:00.000001")]


def test_thresholds_are_inclusive_and_null_maps_to_normal(spark):
    statuses = evaluate(
        spark,
        lambda value: threshold_status(value, 0.1, 0.25),
        "double",
        [None, 0.0999, 0.1, 0.2499, 0.25],
    )
    assert statuses == ["normal", "normal", "warning", "warning", "critical"]
    assert (
        evaluate(
            spark,
            lambda status: worst_status(status, lit("warning")),
            "string",
            statuses[::2],
        )
        == statuses[2:]
    )
