"""Tests for streaming and incremental jobs under failures, retries and out-of-order data."""

from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, input_file_name

from driftmark import Features, Monitor, MonitorSettings
from driftmark.plans.baselines import get_or_create_profile
from driftmark.plans.incremental import IncrementalMonitor, run_incremental
from driftmark.plans.outbox import AlertOutbox
from driftmark.plans.outputs import MonitorTables
from driftmark.queries import streams, streams_sql
from driftmark.queries.standard import (
    ALL_MEASURES,
    standard_settings,
    without_lookbacks,
)
from driftmark.sources.store import DayPartitionedTable, Store, collect_days
from driftmark.sources.tables import AGENT_LOG_SCHEMA, BATCH_SETTING, load, stream_table
from driftmark.streaming.accuracy import LabelAccuracyStream
from driftmark.streaming.dedupe import DedupeStream
from driftmark.streaming.drift import MonitorStream, run_stream
from driftmark.streaming.quality import HourlyQualityStream, SlidingAlertStream
from driftmark.streaming.replay import Feed, run_until_caught_up
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    with_row_counter,
    count_spark_jobs,
    physical_plan,
    collect_rows,
    table_records,
    utc,
)

NOON = utc("2025-03-24T12:00")


def test_feed_delivers_each_row_exactly_once(spark, odd_dir):
    log_df = load(spark, odd_dir, "agent_log")
    batches = [
        collect_rows(batch_df)
        for batch_df in Feed(log_df, AGENT_LOG_SCHEMA).deliveries(3)
    ]
    assert all(batches)
    assert_same_rows(sum(batches, []), log_df)


def test_batch_that_fails_before_commit_is_not_double_counted(
    spark, odd_dir, store, tmp_path
):
    log_df = load(spark, odd_dir, "agent_log")
    landing_dir = str(tmp_path / "landing")
    log_df.repartition(2).write.parquet(landing_dir)
    stream_df = (
        spark.readStream.schema(AGENT_LOG_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(landing_dir)
    )

    class FailAfterWriteStream(HourlyQualityStream):
        def absorb(self, batch_df, batch_id):
            super().absorb(batch_df, batch_id)
            raise OSError("lost before the batch was committed")

    with pytest.raises(StreamingQueryException):
        run_until_caught_up(
            FailAfterWriteStream(store).writer(stream_df), str(tmp_path / "checkpoint")
        )
    job = HourlyQualityStream(store)
    run_until_caught_up(job.writer(stream_df), str(tmp_path / "checkpoint"))

    assert_matches_sql(job.result(), odd_dir, streams_sql.ON_TIME_HOURLY_QUALITY)
    assert (
        job.set_aside().count() + job.result().agg(F.sum("request_count")).first()[0]
        == log_df.count()
    )


def test_hourly_quality_reads_batch_once(spark, odd_dir, store):
    log_df = load(spark, odd_dir, "agent_log")
    rows_read = spark.sparkContext.accumulator(0)
    job = HourlyQualityStream(store)
    job.absorb(with_row_counter(log_df, rows_read), 0)
    assert rows_read.value == log_df.count()
    assert_matches_sql(job.result(), odd_dir, streams_sql.ON_TIME_HOURLY_QUALITY)


def test_hourly_quality_writes_one_file_per_day_without_shuffle(
    spark, odd_dir, store, monkeypatch
):
    plans = {}
    original_write = store.replace_partitions

    def capture_plan_and_write(table, df, partition_by):
        plans[table] = physical_plan(df)
        original_write(table, df, partition_by)

    monkeypatch.setattr(store, "replace_partitions", capture_plan_and_write)
    job = HourlyQualityStream(store)
    job.absorb(load(spark, odd_dir, "agent_log").repartition(3), 0)
    assert "Exchange" not in plans["hourly_quality"]
    assert job.result().select(input_file_name()).distinct().count() == len(
        collect_days(job.result())
    )


def test_rows_are_counted_or_quarantined_intact_with_nulls_duplicates_and_empty_batches(
    spark, store
):
    schema = (
        "event_ts timestamp, ingest_ts timestamp, agent_name string, response string, retrieved_context string, "
        "`user.score` double, set_aside string"
    )
    cutoff = utc("2025-03-24T18:00")
    after_cutoff = utc("2025-03-24T18:00:01")
    # The responses and contexts are synthetic.
    on_time = [
        (NOON, cutoff, None, "always open", "open", 1.0, "x"),
        (NOON, None, None, None, None, None, None),
    ]
    late = (NOON, after_cutoff, "a", "never open", None, float("nan"), "y")
    undated = (None,) * 7
    job = HourlyQualityStream(store)
    for batch_id, rows in enumerate(
        [[], [late, late, undated], [*on_time, *on_time, undated]]
    ):
        job.absorb(spark.createDataFrame(rows, schema), batch_id)
    assert_same_rows(job.result(), [(None, NOON, 4, 11.0, 0.5, 0.5)])
    assert_same_rows(
        job.set_aside(),
        [*[(*late, "too_late", 1)] * 2, *((*undated, "undated", n) for n in (1, 2))],
    )


def test_alerts_are_cleared_when_rate_drops(spark, store):
    def make_responses(count: int, context: str):
        # The response and its context are synthetic.
        schema = "event_ts timestamp, agent_name string, response string, retrieved_context string"
        return spark.createDataFrame(
            [(NOON, "a", "parcel arrives", context)] * count, schema
        )

    job = SlidingAlertStream(store)
    job.absorb(make_responses(1, "nothing alike"), 0)
    assert [row.severity for row in job.result().collect()] == ["critical"] * 24
    job.absorb(make_responses(19, "parcel"), 1)
    assert [row.severity for row in job.result().collect()] == ["warning"] * 24
    job.absorb(make_responses(1, "parcel"), 2)
    assert job.result().isEmpty()


@pytest.mark.parametrize("tables", ["odd_dir", "given_dir"])
def test_dedupe_keeps_one_source_row_per_key(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    versions_by_key = defaultdict(set)
    for row in table_records(data_dir, "agent_log"):
        versions_by_key[row["request_id"], row["event_ts"]].add(
            (row["ingest_ts"], row["agent_name"], row["response"])
        )
    stored_rows = collect_rows(streams.stream_dedupe_requests(spark, data_dir))
    assert (
        len(stored_rows)
        == len({row[:2] for row in stored_rows})
        == len(versions_by_key)
    )
    assert all(row[2:] in versions_by_key[row[:2]] for row in stored_rows)


def test_dedupe_batch_retry_is_idempotent(spark, store):
    def make_batch(*keys):
        schema = "request_id long, event_ts timestamp, ingest_ts timestamp"
        return spark.createDataFrame([(*key, NOON) for key in keys], schema)

    job = DedupeStream(store)
    job.absorb(make_batch((1, None), (1, None), (2, NOON)), 0)
    for _ in range(2):
        job.absorb(make_batch((1, None), (1, NOON), (2, NOON)), 1)
    assert_same_rows(job.result().drop("ingest_ts"), [(1, None), (1, NOON), (2, NOON)])


def make_deliveries(spark, *rows):
    return spark.createDataFrame(
        list(rows), "request_id long, event_ts timestamp, ingest_ts timestamp"
    )


def test_dedupe_reads_first_batch_once(spark, store):
    rows_read = spark.sparkContext.accumulator(0)
    job = DedupeStream(store)
    job.absorb(
        with_row_counter(
            make_deliveries(spark, (1, NOON, NOON), (1, NOON, NOON), (2, None, NOON)),
            rows_read,
        ),
        0,
    )
    assert rows_read.value == 3
    assert_same_rows(job.result(), [(1, NOON, NOON), (2, None, NOON)])


def test_stored_keys_are_read_once_for_a_batch_too_large_to_broadcast(
    spark, store, nothing_is_small, monkeypatch
):
    job = DedupeStream(store)
    job.absorb(make_deliveries(spark, (1, NOON, NOON), (2, NOON, NOON)), 0)
    rows_read = spark.sparkContext.accumulator(0)
    original_read = DayPartitionedTable.read
    monkeypatch.setattr(
        DayPartitionedTable,
        "read",
        lambda *args: with_row_counter(original_read(*args), rows_read),
    )
    job.absorb(make_deliveries(spark, (1, NOON, NOON), (3, NOON, NOON)), 1)
    assert rows_read.value == 2


@pytest.mark.parametrize("large", [False, True])
def test_dedupe_keeps_earliest_record_with_nulls_duplicates_and_empty_batches(
    spark, store, request, large
):
    if large:
        request.getfixturevalue("nothing_is_small")
    later = utc("2025-03-26T12:00")
    first = [(1, NOON, NOON), (2, None, NOON), (3, NOON, None), (None, NOON, NOON)]
    # A row with a null request_id never matches a stored record.
    second = [(1, later, later), (4, None, later), (None, NOON, later)]
    dupes = [(1, NOON, later), (2, None, later), (3, NOON, later), (None, NOON, later)]
    job = DedupeStream(store)
    for batch_id, rows in [
        (0, first * 2 + dupes),
        (0, first * 2 + dupes),
        (1, []),
        (2, second * 2 + dupes),
    ]:
        job.absorb(make_deliveries(spark, *rows), batch_id)
    assert_same_rows(job.result(), first + second)


def test_label_accuracy_handles_out_of_order_events_and_batch_retries(
    spark, odd_dir, store
):
    job = LabelAccuracyStream(store)
    events_df = job.events(
        load(spark, odd_dir, "classifier_log"), load(spark, odd_dir, "late_labels")
    )
    for batch_id in (0, 1, 1, 2):
        job.absorb(
            events_df.filter(f"pmod(hash(dated, label_id), 3) = {batch_id}"), batch_id
        )
    assert_matches_sql(job.result(), odd_dir, streams_sql.ACCURACY_FROM_LATE_LABELS)


def test_incremental_runs_process_each_row_once_against_frozen_baseline(
    spark, store, monkeypatch
):
    def make_df(*rows):
        return spark.createDataFrame(
            list(rows), "event_ts timestamp, ingest_ts timestamp, zone string"
        )

    def select_summary(metrics_df):
        return metrics_df.select(
            "metric_time", "request_count", "overall_status", "last_run"
        )

    evening = utc("2025-03-24T20:00")
    next_day = utc("2025-03-25T12:00")
    store.overwrite("good", make_df((NOON, NOON, "north")))
    store.overwrite(
        "live", make_df(*((time, time, "north") for time in (NOON, evening, next_day)))
    )
    settings = MonitorSettings(
        store.name("good"),
        store.name("live"),
        Features(categorical=["zone"]),
        model_type="other",
        grain="hour",
        run_date=next_day.date(),
        output=store.output,
    )
    run_incremental(spark, settings)

    store.overwrite("good", make_df((NOON, NOON, "south")))
    store.append("live", make_df((NOON, utc("2025-03-27"), "north")))
    with monkeypatch.context() as patch:
        patch.setattr(Store, "append", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run_incremental(spark, settings)
    metrics_df = run_incremental(spark, settings)
    assert_same_rows(
        select_summary(metrics_df),
        [(NOON, 2, "normal", 2), (evening, 1, "normal", 1), (next_day, 1, "normal", 1)],
    )

    files = sorted(metrics_df.inputFiles())
    assert sorted(run_incremental(spark, settings).inputFiles()) == files


@pytest.mark.parametrize("by_path", [False, True])
def test_scheduled_stream_ingests_only_new_files(spark, store, by_path):
    def make_df(*zones: str):
        return spark.createDataFrame(
            [(NOON, zone) for zone in zones], "event_ts timestamp, zone string"
        )

    store.overwrite("good", make_df("north"))
    store.overwrite("live", make_df("north", "north"))
    log_table = store.current_path("live") if by_path else store.name("live")
    features = Features(categorical=["zone"])
    settings = MonitorSettings(
        store.name("good"),
        log_table,
        features,
        model_type="other",
        run_date=NOON.date(),
        output=store.output,
    ).but(post_alerts=True)
    assert_same_rows(
        run_stream(spark, settings).select("request_count", "overall_status"),
        [(2, "normal")],
    )
    store.append("live", make_df("south"))
    for _ in range(2):
        assert_same_rows(
            run_stream(spark, settings).select("request_count", "overall_status"),
            [(3, "critical")],
        )
    alerts_df = AlertOutbox(store, settings.model_name).posted()
    assert_same_rows(
        alerts_df.select("metric_name", "severity"), [("max_feature_psi", "critical")]
    )


def test_monitor_stream_reads_batch_once_with_bounded_job_count(spark, odd_dir):
    settings = without_lookbacks(standard_settings(spark, odd_dir))
    log_df = IncrementalMonitor(spark, settings, "stream").condense(
        load(spark, odd_dir, "agent_log")
    )
    job = MonitorStream(spark, settings)
    rows_read = spark.sparkContext.accumulator(0)
    job.absorb(log_df, 0)
    job_count = count_spark_jobs(
        spark, lambda: job.absorb(with_row_counter(log_df, rows_read), 1)
    )
    assert rows_read.value == log_df.count()
    assert job_count <= 26


@pytest.mark.parametrize("large", [False, True])
def test_monitor_upserts_only_its_periods_with_nulls_duplicates_and_empty_batches(
    spark, store, request, large
):
    if large:
        request.getfixturevalue("nothing_is_small")
    schema = "event_ts timestamp, agent_name string, zone string"
    evening = utc("2025-03-24T20:00")
    store.overwrite("good", spark.createDataFrame([(NOON, "a", None)], schema))
    settings = MonitorSettings(
        store.name("good"),
        "unused",
        Features(categorical=["zone"]),
        output=store.output,
    )
    settings = without_lookbacks(settings).but(
        model_type="other", grain="hour", per_agent=True
    )
    batches_by_model = {
        "first": [[(NOON, "a", "north"), (evening, "a", "north")]],
        "second": [
            [],
            [
                (NOON, "a", None),
                (NOON, "a", None),
                (None, "a", None),
                (NOON, None, None),
            ],
        ],
    }
    for model_name, batches in batches_by_model.items():
        monitor = IncrementalMonitor(
            spark, settings.but(model_name=model_name), "stream"
        )
        job = MonitorStream(spark, monitor.settings)
        for batch_id, rows in enumerate(batches):
            job.absorb(monitor.condense(spark.createDataFrame(rows, schema)), batch_id)
    assert_same_rows(
        job.result().select("metric_time", "request_count"), [(NOON, 2), (evening, 1)]
    )
    assert_same_rows(
        job.detail().select("metric_time", "drift_status"),
        [(NOON, "normal"), (evening, "critical")],
    )


def test_frozen_baseline_rejects_new_categorical_feature(spark, store):
    baseline_df = spark.range(1).selectExpr("'north' AS zone", "'basic' AS plan")
    get_or_create_profile(store, lambda: baseline_df, Features(categorical=["zone"]))
    with pytest.raises(ValueError, match="frozen without plan"):
        get_or_create_profile(
            store, lambda: baseline_df, Features(categorical=["zone", "plan"])
        )


def test_late_rows_with_already_processed_ingest_time_are_counted_once(
    spark, odd_dir, store
):
    settings = standard_settings(spark, odd_dir, "regression").but(
        prediction_drift=True, ks_distance=True
    )
    batch_result = Monitor(spark, settings).evaluate()
    log_df = load(spark, odd_dir, "regressor_log")
    incremental_settings = settings.but(
        log_table=store.name("live"), output=store.output
    )
    is_late = expr("request_id % 4 = 1 AND hash(event_ts) % 3 = 0")
    store.overwrite("live", log_df.filter(~is_late))
    run_incremental(spark, incremental_settings, landed_before=utc("2025-03-28"))
    run_incremental(spark, incremental_settings)
    store.append("live", log_df.filter(is_late))
    metrics_df = run_incremental(spark, incremental_settings)
    assert_same_rows(
        metrics_df.select(*batch_result.metrics.columns), batch_result.metrics
    )
    assert_same_rows(
        MonitorTables(store).detail().select(*ALL_MEASURES),
        batch_result.detail.select(*ALL_MEASURES),
    )
    assert {2, 3} <= {row.last_run for row in metrics_df.collect()}
    files = sorted(metrics_df.inputFiles())
    assert sorted(run_incremental(spark, incremental_settings).inputFiles()) == files


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, odd_dir, store, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    checkpoint_dir = tmp_path / "checkpoint"
    load(spark, odd_dir, "agent_log").repartition(3).write.parquet(landing_dir)
    spark.conf.set(BATCH_SETTING, "1000")
    stream_df = stream_table(spark, landing_dir)
    spark.conf.unset(BATCH_SETTING)
    job = HourlyQualityStream(store)
    run_until_caught_up(job.writer(stream_df), str(checkpoint_dir))
    assert len(list(checkpoint_dir.glob("commits/[0-9]"))) == 3
    assert_matches_sql(job.result(), odd_dir, streams_sql.ON_TIME_HOURLY_QUALITY)
