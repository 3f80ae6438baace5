"""Query plan properties that matter at scale, and code paths used only for large data."""

import gc
import re
import time
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, repeat, spark_partition_id

from driftmark.operators.feedback import running_max
from driftmark.operators.lookup import Lookup, salted_join
from driftmark.plans.monitor import Monitor
from driftmark.queries import drift, drift_sql, monitors, monitors_sql, quality
from driftmark.queries.standard import REGRESSOR_FEATURES, standard_settings
from driftmark.settings import REGRESSION, Features, MonitorSettings
from driftmark.sources.scratch import checkpoint, shared_folder
from driftmark.sources.tables import repartition_if_small
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    count_spark_jobs,
    physical_plan,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows share one key and some keys are null."""
    return spark.range(0, 4000, 1, 16).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, 600).selectExpr("id DIV 2 AS key", "id AS payload")
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_salted_join_handles_internal_column_name_collisions(spark, skewed):
    df = skewed.selectExpr("*", "'mine' AS _salt", "'mine' AS _SLOT")
    lookup_df = spark.range(0, 600).selectExpr(
        "id AS key", "id AS _parts", "id AS _salt_"
    )
    assert_same_rows(salted_join(df, lookup_df, ["key"]), df.join(lookup_df, "key"))


def test_salted_join_distributes_identical_rows_across_partitions(spark, skewed):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(0, 4000, 1, 16).selectExpr("0L AS key")
    joined_df = salted_join(df, session.range(5).selectExpr("id AS key"), ["key"])
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 4000 / 3
    )


def test_lookup_is_broadcast_only_when_measured_size_is_small(spark, skewed):
    narrow_df = spark.range(80).selectExpr("id AS key", "'x' AS text")
    wide_df = narrow_df.withColumn(
        "text", repeat("text", col("key").cast("int") + 1_000_000)
    )
    assert "BroadcastHashJoin" in physical_plan(Lookup(narrow_df).join(skewed, ["key"]))
    assert "SortMergeJoin" in physical_plan(Lookup(wide_df).join(skewed, ["key"]))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            monitors.monitor_per_agent, monitors_sql.PER_AGENT_METRICS, id="monitor"
        ),
        pytest.param(monitors.monitor_fleet, monitors_sql.FLEET_METRICS, id="fleet"),
        pytest.param(
            monitors.monitor_backfill, monitors_sql.BACKFILLED_DETAIL, id="backfill"
        ),
        pytest.param(drift.ks_statistic, drift_sql.KS_DISTANCES, id="ks"),
        pytest.param(
            drift.categorical_distribution,
            drift_sql.CATEGORICAL_DISTRIBUTION,
            id="distribution",
        ),
    ],
)
def test_large_table_code_paths_match_reference_sql(
    spark, odd_dir, nothing_is_small, query, sql
):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_job_count_does_not_grow_with_features_or_periods(spark, given_dir):
    settings = standard_settings(spark, given_dir, REGRESSION)
    small = settings.but(
        features=Features(
            ["feature_1", "feature_2"], ["feature_cat_1", "feature_cat_2"]
        )
    )
    all_features = Features(
        REGRESSOR_FEATURES, [f"feature_cat_{n}" for n in (1, 2, 3, 4)]
    )
    large = settings.but(features=all_features, grain="hour")
    small_jobs, large_jobs = (
        count_spark_jobs(spark, Monitor(spark, config).evaluate)
        for config in (small, large)
    )
    assert large_jobs <= small_jobs <= 25


def test_lookback_and_agent_filters_are_pushed_down(spark, given_dir):
    log_df = Monitor(spark, standard_settings(spark, given_dir).but(agent="beta")).log()
    (pushed_filters,) = re.findall(r"PushedFilters: .*", physical_plan(log_df))
    assert (
        "EqualTo(agent_name,beta)" in pushed_filters
        and "GreaterThanOrEqual(event_ts," in pushed_filters
    )


@pytest.mark.parametrize("time_type", ["timestamp_ntz", "date"])
def test_both_time_bounds_are_pushed_down_for_timezone_naive_columns(
    spark, store, time_type
):
    events_df = spark.range(20).selectExpr(
        f"cast(DATE '2025-03-01' + int(id) AS {time_type}) AS event_ts", "id"
    )
    store.overwrite("events", events_df)
    bounds = {"run_date": date(2025, 4, 2), "baseline_before": date(2025, 3, 5)}
    baseline_df = Monitor(
        spark, MonitorSettings(store.name("events"), store.name("events"), **bounds)
    ).baseline()
    (pushed_filters,) = re.findall(r"PushedFilters: .*", physical_plan(baseline_df))
    assert re.search(
        r"GreaterThan\w*\(event_ts,2025-03-0.*LessThan\w*\(event_ts,2025-03-0",
        pushed_filters,
    )
    assert_same_rows(baseline_df.select("id"), [(2,), (3,)])


def test_drift_scans_log_once_and_prunes_text_columns(spark, given_dir):
    (read_schema,) = re.findall(
        r"ReadSchema: .*", physical_plan(drift.numeric_psi(spark, given_dir))
    )
    assert re.findall(r"(\w+):\w", read_schema) == [
        "event_ts",
        "feature_1",
        "feature_2",
        "feature_3",
    ]


def test_text_is_tokenised_once_without_python_udfs(spark, given_dir):
    plan = physical_plan(quality.grounding_flags(spark, given_dir))
    assert plan.count("regexp_extract_all") == 2 and "Python" not in plan


def test_repartition_if_small_shuffles_only_input_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in physical_plan(
        repartition_if_small(spark.range(1000, numPartitions=cores))
    )
    assert (
        2
        * repartition_if_small(
            spark.range(1000, numPartitions=1)
        ).rdd.getNumPartitions()
        >= cores
    )


def test_single_baseline_is_applied_without_join(spark, given_dir):
    assert "Join" not in physical_plan(drift.numeric_psi(spark, given_dir))


def test_review_queue_limit_is_applied_before_shuffle(spark, given_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        physical_plan(quality.review_queue(spark, given_dir)),
    )


@pytest.mark.parametrize("seconds_apart", [0, 0.07, 700])
def test_running_max_matches_window_function(spark, seconds_apart):
    time_expr = f"timestamp_seconds(id DIV 2 * {seconds_apart}) AS time"
    df = spark.range(600).selectExpr(
        "id % 3 DIV 2 AS key", time_expr, "if(id % 41 = 5, hash(id), NULL) AS value"
    )
    expected_df = df.selectExpr(
        "key", "time", "max(value) OVER (PARTITION BY key ORDER BY time)"
    )
    assert_same_rows(running_max(df, "key", "time", ["value"]), expected_df)


def test_running_max_avoids_skew_when_rows_share_key_and_timestamp(spark):
    df = spark.range(0, 4000, 1, 8).selectExpr(
        "7 AS key", "timestamp_seconds(0) AS time", "id AS value"
    )
    partition_counts_df = (
        running_max(df, "key", "time", ["value"])
        .groupBy(spark_partition_id(), "value")
        .count()
    )
    assert_same_rows(partition_counts_df.select("value", "count"), [(3999, 500)] * 8)


def test_unreferenced_checkpoint_is_cleaned_up(spark):
    shared_folder(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    df = checkpoint(spark.range(10))
    (checkpoint_path,) = set(checkpoint_dir.iterdir()) - existing_paths
    del df
    deadline = time.monotonic() + 30
    while checkpoint_path.exists() and time.monotonic() < deadline:
        gc.collect()
        spark._jvm.System.gc()
        time.sleep(0.5)
    assert not checkpoint_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
