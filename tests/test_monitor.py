"""Tests for monitor runs: settings, output tables and views, and failure recovery."""

import json
from dataclasses import asdict
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from driftmark import Columns, Features, Monitor, MonitorSettings, run_monitor
from driftmark.cli import main
from driftmark.plans.backfill import run_backfill
from driftmark.plans.baselines import refresh_baseline
from driftmark.plans.fleet_config import ignored_features
from driftmark.plans.monitor import EmptyBaselineError
from driftmark.plans.outputs import (
    FEATURE_DRIFT_VIEW,
    LATEST_VIEW,
    SUMMARY_VIEW,
    IncompleteRunError,
    MonitorTables,
)
from driftmark.sources.store import TableKindError
from driftmark.sources.tables import MissingColumnError
from tests.support import assert_same_rows, collect_records, collect_rows, utc

SCHEMA = (
    "id long, served timestamp, landed timestamp, model_name string, "
    "amount double, zone string, said string, truth string"
)
MONDAY = utc("2025-03-24")
TUESDAY = utc("2025-03-25")
EARLIER = utc("2025-03-10")

BASELINE = [
    (n, EARLIER, EARLIER, "a", float(n % 4), "north", "yes", "yes") for n in range(8)
]
LOG = [
    *(
        (n, MONDAY, MONDAY, "a", float(n), "north", "yes", "yes" if n < 2 else None)
        for n in range(4)
    ),
    (9, TUESDAY, TUESDAY, "a", 50.0, "south", "no", "yes"),
    (9, TUESDAY, utc("2025-03-26"), "a", 50.0, "south", "no", "no"),
]


@pytest.fixture
def settings(spark, store) -> MonitorSettings:
    """Set up a classifier in catalog tables with custom column names: stable on Monday, drifted on Tuesday."""
    for name, rows in {"good": BASELINE, "live": LOG}.items():
        store.overwrite(name, spark.createDataFrame(rows, SCHEMA).repartition(1))
    return MonitorSettings(
        baseline_table=store.name("good"),
        log_table=store.name("live"),
        model_name="orders",
        model_type="classification",
        features=Features(["amount"], ["zone"]),
        columns=Columns(
            "id",
            "served",
            "landed",
            agent="model_name",
            prediction="said",
            label="truth",
        ),
        run_date=date(2025, 3, 31),
        output=store.output,
    )


def test_run_creates_output_tables_and_sorted_views(spark, store, settings):
    metrics = run_monitor(spark, settings).select(
        "metric_time", "overall_status", "critical_feature_count", "accuracy"
    )
    assert_same_rows(
        metrics, [(MONDAY, "normal", 0, 0.5), (TUESDAY, "critical", 2, 0.5)]
    )
    assert collect_rows(store.read(SUMMARY_VIEW).select("metric_time")) == [
        (TUESDAY,),
        (MONDAY,),
    ]
    assert collect_rows(
        store.read(LATEST_VIEW).select("model_name", "metric_time")
    ) == [("orders", TUESDAY)]
    drift = collect_rows(store.read(FEATURE_DRIFT_VIEW).select("metric_time", "psi"))
    assert len(drift) == 4 and drift == sorted(drift, reverse=True)


def test_ks_distance_is_computed_only_for_numeric_features(spark, store, settings):
    run_monitor(spark, settings.but(ks_distance=True, prediction_drift=True))
    distances = (
        store.read(FEATURE_DRIFT_VIEW)
        .filter("ks IS NOT NULL")
        .select("metric_time", "feature_name", "ks")
    )
    assert_same_rows(distances, [(MONDAY, "amount", 0.0), (TUESDAY, "amount", 1.0)])


def test_shifted_constant_feature_has_ks_distance_and_null_psi(spark, store, settings):
    store.overwrite("good", store.read("good").filter("amount = 1"))
    result = Monitor(
        spark, settings.but(features=Features(["amount"]), ks_distance=True)
    ).evaluate()
    expected = [(MONDAY, None, 0.5, "normal"), (TUESDAY, None, 1.0, "normal")]
    assert_same_rows(
        result.detail.select("metric_time", "psi", "ks", "drift_status"), expected
    )
    assert_same_rows(
        result.metrics.select("max_feature_psi", "critical_feature_count"),
        [(None, None)] * 2,
    )


def test_run_without_features_reports_volume_and_no_drift(spark, settings):
    result = Monitor(spark, settings.but(features=Features())).evaluate()
    metrics = result.metrics.select(
        "overall_status", "max_feature_psi", "critical_feature_count", "request_count"
    )
    assert_same_rows(metrics, [("normal", None, None, 4), ("normal", None, None, 2)])
    assert result.detail.isEmpty()


@pytest.mark.parametrize(
    ("change", "missing"),
    [
        ({"features": Features(["amont"])}, "amont"),
        ({"model_type": "llm_agent"}, "response, retrieved_context"),
    ],
)
def test_missing_column_raises_before_any_write(
    spark, store, settings, change, missing
):
    with pytest.raises(MissingColumnError, match=missing):
        run_monitor(spark, settings.but(**change))
    assert not spark.catalog.tableExists(store.name(settings.output.detail_table))


def test_context_column_is_optional_for_agent_logs(spark, settings):
    columns = Columns(event_time="served", response="said", context=None)
    agent_settings = settings.but(
        model_type="llm_agent",
        columns=columns,
        features=Features(),
        certainty_phrases=["yes"],
    )
    metrics = Monitor(spark, agent_settings).evaluate().metrics
    quality = metrics.select(
        "avg_response_length", "hallucination_rate_proxy", "overconfidence_rate"
    )
    assert_same_rows(quality, [(3.0, None, 1.0), (2.0, None, 0.0)])


def test_expired_baseline_raises_when_baseline_is_required(spark, settings):
    with pytest.raises(EmptyBaselineError):
        run_monitor(
            spark, settings.but(baseline_lookback_days=5, require_baseline=True)
        )


@pytest.mark.parametrize(
    "change", [{"grain": "Hour"}, {"model_name": ""}, {"prediction_drift": True}]
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(ValueError):
        MonitorSettings("good", "live", **change)


def test_failed_metrics_write_raises_incomplete_run_error(
    spark, store, settings, monkeypatch
):
    original_overwrite = store.overwrite

    def fail_on_metrics(table, df):
        if table == settings.output.metrics_table:
            raise OSError("disk full")
        return original_overwrite(table, df)

    monkeypatch.setattr(store, "overwrite", fail_on_metrics)
    with pytest.raises(IncompleteRunError):
        run_monitor(spark, settings, store)
    assert MonitorTables(store).detail().count() == 4


def test_history_rerun_keeps_older_periods_and_drops_stale_detail_rows(
    spark, store, settings
):
    settings = settings.but(keep_history=True)
    run_monitor(spark, settings)
    next_run_date = date(2025, 4, 1)
    metrics = run_monitor(
        spark, settings.but(run_date=next_run_date, features=Features())
    )
    assert_same_rows(
        metrics.select("metric_time", "run_date"),
        [(MONDAY, settings.run_date), (TUESDAY, next_run_date)],
    )
    detail = store.read(FEATURE_DRIFT_VIEW).select("metric_time", "feature_name")
    assert_same_rows(detail, [(MONDAY, "amount"), (MONDAY, "zone")])


def test_backfill_can_be_resumed_and_rerun(spark, store, settings):
    store.overwrite("first_day", store.read("live").filter("id < 9"))
    run_backfill(spark, settings.but(log_table=store.name("first_day")))
    monday_files = set(store.read(settings.output.detail_table).inputFiles())
    resumed = collect_rows(run_backfill(spark, settings))
    assert len(resumed) == 4 and monday_files < set(
        store.read(settings.output.detail_table).inputFiles()
    )
    recomputed = run_backfill(spark, settings, resume=False, days_per_step=1)
    assert_same_rows(recomputed, [(*row[:-1], 3) for row in resumed])


def test_backfill_reprocesses_day_with_late_arriving_rows(spark, store, settings):
    def select_amount_status(detail):
        return detail.filter("feature_name = 'amount'").select(
            "metric_time", "drift_status", "last_run"
        )

    late_rows = store.read("live").filter("id IN (2, 3)").collect()
    store.overwrite("live", store.read("live").filter("id NOT IN (2, 3)"))
    assert_same_rows(
        select_amount_status(run_backfill(spark, settings)),
        [(MONDAY, "critical", 1), (TUESDAY, "critical", 1)],
    )
    store.append("live", spark.createDataFrame(late_rows, SCHEMA))
    detail = run_backfill(spark, settings)
    assert_same_rows(
        select_amount_status(detail), [(MONDAY, "normal", 2), (TUESDAY, "critical", 1)]
    )
    files = sorted(detail.inputFiles())
    assert sorted(run_backfill(spark, settings).inputFiles()) == files


def test_backfill_and_scheduled_runs_share_history(spark, store, settings):
    scheduled_settings = settings.but(
        keep_history=True, run_date=date(2025, 4, 1), ks_distance=True
    )
    run_monitor(spark, scheduled_settings)
    run_backfill(spark, settings)
    run_monitor(spark, scheduled_settings)
    history = store.read(FEATURE_DRIFT_VIEW).filter("feature_name = 'amount'")
    assert_same_rows(
        history.select("metric_time", "baseline_rows", "ks"),
        [(MONDAY, 8, None), (TUESDAY, None, 1.0)],
    )


def test_history_upserts_by_model_and_period_across_monitors(spark, store, settings):
    run_monitor(spark, settings.but(keep_history=True, per_agent=True))
    next_run_date = date(2025, 4, 1)
    metrics = run_monitor(
        spark,
        settings.but(
            keep_history=True, agent="a", model_name="a", run_date=next_run_date
        ),
    )
    expected = [("a", MONDAY, settings.run_date), ("a", TUESDAY, next_run_date)]
    assert_same_rows(metrics.select("model_name", "metric_time", "run_date"), expected)
    assert MonitorTables(store).detail().count() == 4


@pytest.mark.parametrize("keep_history", [True, False])
def test_snapshot_and_history_tables_cannot_overwrite_each_other(
    spark, store, settings, keep_history
):
    original_metrics = collect_rows(
        run_monitor(spark, settings.but(keep_history=keep_history))
    )
    for _ in ("known to the catalog", "forgotten by it"):
        with pytest.raises(TableKindError):
            run_monitor(
                spark, settings.but(keep_history=not keep_history, features=Features())
            )
        assert_same_rows(MonitorTables(store).metrics(), original_metrics)
        for table in (settings.output.detail_table, settings.output.metrics_table):
            spark.sql(f"DROP TABLE IF EXISTS {store.name(table)}")


def test_baseline_refresh_adds_only_days_with_normal_status(spark, store, settings):
    refreshed = collect_records(refresh_baseline(spark, settings.but(per_agent=True)))
    assert_same_rows(
        [
            tuple(row[name] for name in [*store.read("good").columns, "origin"])
            for row in refreshed
        ],
        [(*row, "baseline") for row in BASELINE] + [(*row, "log") for row in LOG[:4]],
    )
    assert_same_rows(store.read("good"), BASELINE)


@pytest.mark.parametrize("by_path", [False, True])
def test_refreshed_baseline_can_be_refreshed_again(spark, store, settings, by_path):
    refreshed = refresh_baseline(spark, settings)
    table = "refreshed_baseline_20250331"
    file_contents = {
        path: Path(urlparse(path).path).read_bytes() for path in refreshed.inputFiles()
    }
    next_settings = settings.but(
        baseline_table=store.current_path(table) if by_path else store.name(table)
    )
    assert_same_rows(refresh_baseline(spark, next_settings), refreshed)
    with pytest.raises(ValueError, match="old baseline"):
        refresh_baseline(spark, next_settings, table)
    assert {
        path: Path(urlparse(path).path).read_bytes()
        for path in store.read(table).inputFiles()
    } == file_contents


def test_fleet_reports_each_ignored_feature_once(spark):
    config = spark.createDataFrame(
        [("a", ["size", "sise", "sise", "zone"], ["zone"]), ("b", [], ["Zone"])],
        "model_name string, numeric_features array<string>, categorical_features array<string>",
    )
    expected = [
        ("a", "numeric", "sise"),
        ("a", "numeric", "zone"),
        ("b", "categorical", "Zone"),
    ]
    assert_same_rows(ignored_features(config, Features(["size"], ["zone"])), expected)


def test_cli_runs_monitor_from_json_settings(store, settings, tmp_path, capsys):
    path = tmp_path / "settings.json"
    path.write_text(json.dumps(asdict(settings), default=str))
    main(["monitor", str(path), "--run-date", "2025-04-01"])
    assert "critical" in capsys.readouterr().out
    assert collect_rows(MonitorTables(store).metrics().select("metric_time")) == [
        (TUESDAY,)
    ]


@pytest.mark.parametrize(
    "text",
    ["{", '{"baseline_table": "good"}', '{"features": {"numerical": ["amount"]}}'],
)
def test_cli_reports_invalid_settings(tmp_path, capsys, text):
    path = tmp_path / "settings.json"
    path.write_text(text)
    with pytest.raises(SystemExit):
        main(["monitor", str(path)])
    assert f"cannot use {path}" in capsys.readouterr().err
