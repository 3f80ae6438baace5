"""Monitoring coverage reports: rows outside the lookback windows, features skipped by drift scoring, and traffic gaps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lead,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
)

from driftmark.functions.periods import start_of_day, period_number, add_hours
from driftmark.functions.values import column, is_missing_number
from driftmark.operators.binning import MIN_EDGES
from driftmark.operators.deciles import SKETCH_ACCURACY, compute_exact_edges
from driftmark.operators.reshape import named_agents, columns_as_doubles, with_period
from driftmark.settings import Features

LENGTH_PERCENTILES = (50, 95, 99)

# 2^14 HyperLogLog registers estimate a distinct count with a standard error under 1%.
_REGISTER_BITS = 14


def lookback_coverage(
    baseline: DataFrame,
    log: DataFrame,
    run_date: date,
    baseline_days: int,
    scoring_days: int,
) -> DataFrame:
    """Count each agent's rows inside and outside each lookback window, and report whether the agent can be scored."""

    def classify_rows(df: DataFrame, window_name: str, days: int) -> DataFrame:
        event_ts = col("event_ts")
        in_window = event_ts >= start_of_day(run_date, days_back=days)
        status = (
            when(in_window, f"{window_name}_rows")
            .when(~in_window, f"{window_name}_expired")
            .otherwise("undated_rows")
        )
        return df.select(
            "agent_name",
            status.alias("fate"),
            (event_ts >= start_of_day(run_date, days_back=-1)).alias("future"),
        )

    def count_status(status: str) -> Column:
        return count_if(col("fate") == status).alias(status)

    classified = classify_rows(baseline, "baseline", baseline_days).union(
        classify_rows(log, "scoring", scoring_days)
    )
    counts = classified.groupBy("agent_name").agg(
        *map(
            count_status,
            ["baseline_rows", "baseline_expired", "scoring_rows", "scoring_expired"],
        ),
        expr("count_if(fate = 'scoring_rows' AND future) AS future_rows"),
        count_status("undated_rows"),
    )
    readiness = when(col("scoring_rows") == 0, "no_traffic").when(
        col("baseline_rows") == 0, "no_baseline"
    )
    return counts.withColumn("readiness", readiness.otherwise("ready"))


def skipped_features(
    baseline: DataFrame, log: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Return, for each agent in the log, the numeric features with too few baseline edges for a drift score."""
    join_keys = ["agent_name", "feature_name"]
    edges = compute_exact_edges(named_agents(baseline), names, ["agent_name"])
    expected = (
        named_agents(log)
        .select("agent_name")
        .distinct()
        .withColumn("feature_name", explode(lit(list(names))))
    )
    edge_counts = expected.join(edges, join_keys, "left").selectExpr(
        *join_keys,
        "coalesce(value_count, 0) AS value_count",
        "coalesce(array_size(edges), 0) AS edge_count",
    )
    return edge_counts.filter(col("edge_count") < MIN_EDGES)


def missing_rates(baseline: DataFrame, log: DataFrame, features: Features) -> DataFrame:
    """Compute each feature's missing value rate per period, alongside its baseline rate."""

    def compute_rates(df: DataFrame, group_cols: list[str]) -> DataFrame:
        is_missing = {name: column(name).isNull() for name in features.categorical}
        is_missing |= {
            name: is_missing_number(value)
            for name, value in columns_as_doubles(df, features.numeric).items()
        }
        counts = map_from_arrays(
            lit(list(is_missing)), array(*map(count_if, is_missing.values()))
        )
        wide_df = df.groupBy(*group_cols).agg(
            count("*").alias("request_count"), counts.alias("counts")
        )
        long_df = wide_df.select(
            *group_cols,
            "request_count",
            explode("counts").alias("feature_name", "missing_count"),
        )
        return long_df.withColumn(
            "missing_rate", try_divide("missing_count", "request_count")
        )

    baseline_rates = compute_rates(baseline, []).select(
        "feature_name", col("missing_rate").alias("baseline_missing_rate")
    )
    joined = compute_rates(log, ["metric_time"]).join(
        broadcast(baseline_rates), "feature_name"
    )
    return joined.select(
        "metric_time",
        "feature_name",
        "request_count",
        "missing_count",
        "missing_rate",
        "baseline_missing_rate",
    )


def traffic_gaps(log: DataFrame) -> DataFrame:
    """Find runs of UTC hours with no traffic between two active hours of the same agent."""
    active_hours = (
        with_period(named_agents(log), "hour")
        .select("agent_name", "metric_time")
        .distinct()
    )
    gaps = active_hours.select(
        "agent_name",
        add_hours("metric_time", 1).alias("gap_start"),
        lead("metric_time")
        .over(Window.partitionBy("agent_name").orderBy("metric_time"))
        .alias("gap_end"),
    )
    gap_hours = period_number("gap_end", "hour") - period_number("gap_start", "hour")
    return gaps.withColumn("silent_hours", gap_hours).filter("silent_hours > 0")


def traffic_profile(
    log: DataFrame, group_cols: Sequence[str], account_col: str
) -> DataFrame:
    """Estimate each group's distinct account count and response length percentiles using fixed-size sketches."""
    # Hash accounts first, because the HLL sketch ignores empty strings.
    account_hash = when(column(account_col).isNotNull(), xxhash64(column(account_col)))
    percentiles = percentile_approx(
        "length", [percent / 100 for percent in LENGTH_PERCENTILES], SKETCH_ACCURACY
    )
    profile = (
        log.select(
            *group_cols,
            account_hash.alias("account"),
            length("response").alias("length"),
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("request_count"),
            hll_sketch_estimate(hll_sketch_agg("account", _REGISTER_BITS)).alias(
                "distinct_accounts"
            ),
            percentiles.alias("lengths"),
        )
    )
    percentile_cols = {
        f"length_p{percent}": get("lengths", index)
        for index, percent in enumerate(LENGTH_PERCENTILES)
    }
    return profile.withColumns(percentile_cols).drop("lengths")
