"""Tests for tables that are overwritten by day partition."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from driftmark import Output
from driftmark.plans.ledger import Ledger, merge_by_sum
from driftmark.sources.scratch import shared_folder
from driftmark.sources.store import (
    DayPartitionedTable,
    Store,
    collect_days,
    scratch_output,
)
from tests.support import assert_same_rows, count_spark_jobs, utc

MORNING = utc("2025-03-24T08:00")
EVENING = utc("2025-03-24T20:00")
NEXT_DAY = utc("2025-03-25T08:00")


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "metric_time timestamp, value int"
    )


def test_upsert_replaces_only_target_periods(store, frame):
    table = DayPartitionedTable(store, "history")
    for owner in ("a", "it's/b=c"):
        table.write(frame((MORNING, 1), (EVENING, 1), (NEXT_DAY, 1)), owner=owner)
    periods_df = frame((EVENING, 0), (NEXT_DAY, 0)).select("metric_time")
    table.upsert(
        collect_days(periods_df), frame((EVENING, 2)), periods_df, owner="it's/b=c"
    )
    unchanged_rows = [(time, 1, "a") for time in (MORNING, EVENING, NEXT_DAY)]
    assert_same_rows(
        table.read(),
        [*unchanged_rows, (MORNING, 1, "it's/b=c"), (EVENING, 2, "it's/b=c")],
    )


def test_null_timestamps_use_separate_partition(store, frame):
    table = DayPartitionedTable(store, "rows")
    assert table.write(
        frame((None, 1), (utc("1969-12-31T23:00"), 2), (MORNING, 3))
    ) == {-1, 20171}
    assert_same_rows(table.read({None, -1}).select("value"), [(1,), (2,)])
    assert table.read(set()).isEmpty()


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_history_is_preserved_after_catalog_entry_is_dropped(
    spark, frame, table_format
):
    store = Store(
        spark, replace(scratch_output(spark, "test"), table_format=table_format)
    )
    table = DayPartitionedTable(store, "history")
    table.write(frame((MORNING, 1)), batch_id=0)
    spark.sql(f"DROP TABLE {store.name('history')}")
    table.write(frame((NEXT_DAY, 2)), batch_id=1)
    assert_same_rows(table.read(), [(MORNING, 1, 0), (NEXT_DAY, 2, 1)])


@pytest.mark.parametrize("catalog", ["", "spark_catalog."])
def test_dropped_tables_are_recovered_without_configured_location(
    spark, store, frame, catalog
):
    default_location_store = Store(spark, Output(catalog + store.output.schema))
    for value in (1, 2):
        default_location_store.overwrite("latest", frame((MORNING, value)))
        spark.sql(f"DROP TABLE {store.name('latest')}")
        assert_same_rows(default_location_store.read("latest"), [(MORNING, value)])


def test_write_rejects_mismatched_columns(store, frame):
    table = DayPartitionedTable(store, "history")
    table.write(frame((MORNING, 1)))
    with pytest.raises(ValueError, match="columns"):
        table.write(frame((MORNING, 1)).withColumnRenamed("value", "worth"))


def test_failed_overwrite_leaves_previous_table_readable(spark, store, frame):
    store.overwrite("latest", frame((MORNING, 1)))
    with pytest.raises(PySparkException):
        store.overwrite(
            "latest",
            frame((EVENING, 2), (EVENING, 0)).selectExpr(
                "metric_time", "4 % value AS value"
            ),
        )
    assert_same_rows(store.read("latest"), [(MORNING, 1)])
    spark.sql(f"DROP TABLE {store.name('latest')}")
    assert_same_rows(store.read("latest"), [(MORNING, 1)])
    assert_same_rows(
        store.overwrite("latest", store.read("latest").select("value")), [(1,)]
    )


def test_ledger_is_idempotent_and_retains_at_most_two_partitions_per_day(
    spark, store, frame
):
    for batch_id in (0, 0, 1, 2, 2, 3, 4):
        entries_df = frame(
            (MORNING, 10**batch_id), *([(NEXT_DAY, 7)] if batch_id == 1 else [])
        )
        entries_df = entries_df.selectExpr("metric_time", "bigint(value)")
        Ledger(store, "ledger", merge_by_sum(["metric_time"])).add(entries_df, batch_id)
    totals_df = Ledger(store, "ledger", merge_by_sum(["metric_time"])).totals(
        {20171, 20172}, 4
    )
    assert_same_rows(totals_df, [(MORNING, 11111), (NEXT_DAY, 7)])
    assert spark.sql(f"SHOW PARTITIONS {store.name('ledger')}").count() == 3


def test_ledger_skips_lookup_for_recently_written_days(spark, store, frame):
    ledger = Ledger(store, "ledger", merge_by_sum(["metric_time"]))
    entries_df = frame((MORNING, 1)).selectExpr("metric_time", "bigint(value)")
    Ledger(store, "ledger", merge_by_sum(["metric_time"])).add(entries_df, 0)
    jobs_after_restart = count_spark_jobs(spark, lambda: ledger.add(entries_df, 1))
    assert (
        count_spark_jobs(spark, lambda: ledger.add(entries_df, 2)) < jobs_after_restart
    )
    assert_same_rows(ledger.totals({20171}, 2), [(MORNING, 3)])


def test_ledger_totals_handle_nulls_retries_and_empty_batches(store, frame):
    ledger = Ledger(store, "ledger", merge_by_sum(["metric_time"]))
    batches = [
        [(MORNING, 1), (MORNING, 1), (NEXT_DAY, None)],
        [(MORNING, 10), (None, 5)],
        [(MORNING, 100), (NEXT_DAY, 7)],
        [],
        [(MORNING, 1000), (EVENING, None)],
    ]
    for batch_id in (0, 1, 2, 2, 3, 4):
        ledger.add(
            frame(*batches[batch_id]).selectExpr("metric_time", "bigint(value)"),
            batch_id,
        )
    assert_same_rows(
        ledger.totals({20171, 20172}, 4),
        [(MORNING, 1112), (EVENING, None), (NEXT_DAY, 7)],
    )


def test_output_location_is_outside_checkpoint_dir(spark, store):
    assert shared_folder(spark).removeprefix("file:") not in store.output.location
