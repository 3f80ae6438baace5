"""The population stability index (PSI) between the bucket counts of each period and a baseline.

Counts are a DataFrame with `metric_time`, `bucket`, `row_count` and the key columns `on`, which identify the feature
and baseline. Baseline rows have a null `metric_time`. Buckets may be bins, categories or words, and there may be
billions of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, stack

from driftmark.functions.periods import add_hours
from driftmark.functions.scores import threshold_status, psi_term
from driftmark.operators.lookup import Lookup
from driftmark.operators.ranking import top_rows
from driftmark.settings import Thresholds
from driftmark.sources.scratch import checkpoint

# Counts with up to this many rows are scored in a single task, which avoids several shuffles for small inputs.
_SINGLE_TASK_ROW_LIMIT = 50_000


def with_shares(
    counts: DataFrame, on: Sequence[str], few_buckets: bool = False
) -> DataFrame:
    """Add each bucket's `share` of its period, or of the baseline.

    If `few_buckets` is set or `counts` is observed to be small, each feature's rows are co-located in one partition
    so downstream steps need no further shuffle. Otherwise the buckets stay distributed and are joined with their
    totals.
    """
    share_expr = f"row_count / sum(row_count) OVER (PARTITION BY {', '.join(on)}, metric_time) AS share"
    if few_buckets:
        return counts.repartition(*on).selectExpr("*", share_expr)
    counts_lookup = Lookup(counts, rows=count("*"))
    counts = counts_lookup.rows
    if (
        counts_lookup.is_small
        and counts_lookup.measures["rows"] <= _SINGLE_TASK_ROW_LIMIT
    ):
        return counts.coalesce(1).selectExpr("*", share_expr)
    samples = counts.withColumn(
        "_sample", expr("coalesce(string(unix_seconds(metric_time)), 'baseline')")
    )
    totals = Lookup(
        samples.groupBy(*on, "_sample").agg(F.sum("row_count").alias("_total"))
    )
    return totals.join(samples, [*on, "_sample"]).selectExpr(
        *counts.columns, "row_count / _total AS share"
    )


def compute_psi(shares: DataFrame, on: Sequence[str]) -> DataFrame:
    """Compute the PSI of every period in the result of `with_shares` against its baseline.

    Returns `on`, `metric_time`, `value_count`, `bucket_count`, `new_buckets`, `absent_buckets` and `psi`.

    The baseline is not replicated per period. Its PSI terms are summed once as if every bucket were absent, and each
    period subtracts the terms of the buckets it contains. Both windows hold one row per period in each partition.
    """

    def baseline_value_sql(col_name: str, *partition_cols: str) -> str:
        return f"max(if(metric_time IS NULL, {col_name}, NULL)) OVER (PARTITION BY {', '.join([*on, *partition_cols])})"

    sums = (
        shares.selectExpr(
            "*", f"{baseline_value_sql('share', 'bucket')} AS expected_share"
        )
        .groupBy(*on, "metric_time")
        .agg(
            F.sum("row_count").alias("value_count"),
            count("*").alias("bucket_count"),
            count("expected_share").alias("known_buckets"),
            F.sum(psi_term("share", "expected_share")).alias("held"),
            F.sum(psi_term("0", "expected_share")).alias("if_absent"),
        )
    )
    psi_components = sums.selectExpr(
        "*",
        f"coalesce({baseline_value_sql('bucket_count')}, 0) - known_buckets AS absent_buckets",
        f"greatest({baseline_value_sql('if_absent')} - if_absent, 0D) AS absent",
    )
    return psi_components.filter("metric_time IS NOT NULL").selectExpr(
        *on,
        "metric_time",
        "value_count",
        "bucket_count",
        "bucket_count - known_buckets AS new_buckets",
        "absent_buckets",
        "held + if(absent_buckets > 0, absent, 0D) AS psi",
    )


def with_drift_status(
    scores: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add `drift_status` by comparing `psi` with the thresholds."""
    return scores.withColumn(
        "drift_status",
        threshold_status(col("psi"), thresholds.psi_warn, thresholds.psi_crit),
    )


def compute_day_over_day_psi(daily_shares: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run `compute_psi` for each UTC day against the previous day, where both have values."""
    # Emit each row twice: as a period for its own day and as the baseline for the next day.
    stack_expr = stack(
        lit(2), "metric_time", "metric_time", add_hours("metric_time", 24), lit(None)
    )
    stacked_shares = daily_shares.select(
        *on, "bucket", "row_count", "share", stack_expr.alias("day", "metric_time")
    )
    return (
        compute_psi(stacked_shares, [*on, "day"])
        .filter("bucket_count - new_buckets + absent_buckets > 0")
        .drop("day")
    )


def side_by_side(shares: DataFrame, on: Sequence[str]) -> DataFrame:
    """Align period and baseline counts and shares for every bucket present in either.

    Returns `metric_time`, `on`, `bucket`, `day_count`, `day_share`, `baseline_count` and `baseline_share`.
    """
    shares = Lookup(shares)
    actual = shares.rows.filter("metric_time IS NOT NULL")
    expected = shares.rows.filter("metric_time IS NULL")
    baseline_per_period = shares.join(
        expected.drop("metric_time"),
        on,
        part=actual.select(*on, "metric_time").distinct(),
    )
    key_cols = ["metric_time", *on, "bucket"]
    combined = actual.selectExpr(*key_cols, "row_count", "share", "0L", "0D").union(
        baseline_per_period.selectExpr(*key_cols, "0L", "0D", "row_count", "share")
    )
    measures = ["day_count", "day_share", "baseline_count", "baseline_share"]
    return (
        combined.toDF(*key_cols, *measures)
        .groupBy(*key_cols)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def top_contributors(
    shares: DataFrame, on: Sequence[str], min_psi: float, top_n: int = 3
) -> DataFrame:
    """Return the `side_by_side` buckets that contribute most to each period with a `psi` of at least `min_psi`.

    Periods are scored first, so only the drifting ones are joined with all of their baseline's buckets.
    """
    group_cols = ["metric_time", *on]
    shares = checkpoint(shares)
    drifting_periods = Lookup(
        compute_psi(shares, on).filter(col("psi") >= min_psi).select(*group_cols, "psi")
    )
    filtered_shares = drifting_periods.join(
        shares, group_cols, "left_semi"
    ).unionByName(shares.filter("metric_time IS NULL"))
    contributions = side_by_side(filtered_shares, on).withColumn(
        "contribution", psi_term("day_share", "baseline_share")
    )
    # Treat contributions that differ only by floating-point error as ties.
    order_by = [F.round("contribution", 9).desc(), col("bucket")]
    return drifting_periods.join(
        top_rows(contributions, group_cols, order_by, top_n), group_cols
    )
