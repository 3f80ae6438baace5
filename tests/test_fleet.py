"""Tests for fleet runs, config audits and alert deduplication."""

import json
import re
from dataclasses import asdict, replace
from datetime import date
from pathlib import Path

import pytest

from driftmark import (
    Columns,
    Features,
    Fleet,
    FleetSettings,
    Monitor,
    MonitorSettings,
    Source,
)
from driftmark.cli import main
from driftmark.operators.alerts import threshold_alerts
from driftmark.plans.audit import audit_fleet
from driftmark.plans.fleet import (
    FLEET,
    IGNORED_FEATURES_TABLE,
    REJECTED_MONITORS_TABLE,
    run_fleet,
)
from driftmark.plans.outbox import AlertOutbox
from driftmark.plans.outputs import LATEST_VIEW
from tests.support import assert_same_rows, physical_plan, utc

MONDAY = utc("2025-03-24")
TUESDAY = utc("2025-03-25")

VALID_CONFIG = {
    "model_type": "classification",
    "agent_filter": "a",
    "use_context": True,
    "numeric_features": ["amount"],
    "categorical_features": ["zone"],
    "time_grain": "day",
    "baseline_lookback_days": 30,
    "scoring_lookback_days": 7,
    "psi_warn": 0.1,
    "psi_crit": 0.25,
    "hallucination_warn": 0.05,
    "hallucination_crit": 0.1,
}
CONFIG_OVERRIDES = {
    "sound": {},
    "lenient": {"psi_crit": 99.0},
    "numbers_only": {"categorical_features": ["Zone"], "time_grain": "Day"},
    "inverted": {"psi_warn": 0.5},
    "nobody": {"agent_filter": "A"},
    "forgetful": {"baseline_lookback_days": 3},
}


@pytest.fixture
def settings(spark, store) -> FleetSettings:
    """Return fleet settings for one classifier with a stable `amount` and a drifted `zone`."""
    schema = "event_ts timestamp, agent_name string, amount int, zone string, prediction string, label string"
    for table, event_ts, zone in (
        ("good", utc("2025-03-10"), "north"),
        ("live", MONDAY, "south"),
    ):
        rows = [(event_ts, "a", amount, zone, "yes", "yes") for amount in range(4)]
        store.overwrite(table, spark.createDataFrame(rows, schema).repartition(1))
    config = [
        {"model_name": name, **VALID_CONFIG, **overrides}
        for name, overrides in CONFIG_OVERRIDES.items()
    ]
    store.overwrite("monitors", spark.createDataFrame(config).repartition(1))
    return FleetSettings(
        config_table=store.name("monitors"),
        sources={"classification": Source(store.name("good"), store.name("live"))},
        features=Features(["amount"], ["zone"]),
        run_date=date(2025, 3, 31),
        output=store.output,
    )


def test_monitors_sharing_a_source_use_their_own_features_and_thresholds(
    store, settings, tmp_path
):
    path = tmp_path / "fleet.json"
    path.write_text(json.dumps(asdict(settings), default=str))
    main(["fleet", str(path)])
    assert dict(
        store.read(LATEST_VIEW).select("model_name", "overall_status").collect()
    ) == {
        "sound": "critical",
        "lenient": "warning",
        "numbers_only": "normal",
        "inverted": "critical",
        "forgetful": "critical",
    }
    assert_same_rows(
        store.read(IGNORED_FEATURES_TABLE), [("numbers_only", "categorical", "Zone")]
    )


def test_audit_reports_each_misconfigured_setting(spark, settings):
    expected = [
        ("numbers_only", "unknown_feature", "categorical_features", "Zone"),
        ("numbers_only", "unknown_grain", "time_grain", "Day"),
        ("inverted", "warning_unreachable", "psi_warn", "0.5"),
        ("nobody", "no_traffic", "agent_filter", "A"),
        ("nobody", "no_baseline", "agent_filter", "A"),
        ("forgetful", "no_baseline", "agent_filter", "a"),
    ]
    assert_same_rows(audit_fleet(spark, settings), expected)


def test_fleet_applies_source_and_per_monitor_column_mappings(spark, store, settings):
    for table in ("good", "live"):
        store.overwrite(
            table,
            store.read(table).toDF(
                "served", "model", "amount", "zone", "said", "truth"
            ),
        )
    columns = Columns(
        event_time="served", agent="model", prediction="said", label="truth"
    )
    source = replace(settings.sources["classification"], columns=columns)
    label_cols = {
        "usual": None,
        "by_zone": "zone",
        "wrong_type": "amount",
        "wrong_case": "Truth",
    }
    config = [
        {"model_name": name, **VALID_CONFIG, "label_col": col, "response_col": "?"}
        for name, col in label_cols.items()
    ]
    store.overwrite("monitors", spark.createDataFrame(config).repartition(1))
    metrics = run_fleet(spark, replace(settings, sources={"classification": source}))
    assert_same_rows(
        metrics.select("model_name", "accuracy"), [("usual", 1.0), ("by_zone", 0.0)]
    )
    expected = [
        ("wrong_type", "label_col", "amount"),
        ("wrong_case", "label_col", "Truth"),
    ]
    assert_same_rows(store.read(REJECTED_MONITORS_TABLE), expected)


def test_fleet_drift_metrics_match_standalone_monitor(spark, store, settings):
    drift_options = {"prediction_drift": True, "ks_distance": True}
    standalone = MonitorSettings(
        store.name("good"),
        store.name("live"),
        settings.features,
        "sound",
        "classification",
    )
    expected = Monitor(
        spark, standalone.but(run_date=settings.run_date, **drift_options)
    ).feature_detail()
    detail = Fleet(spark, replace(settings, **drift_options)).evaluate().detail
    assert_same_rows(detail.filter("model_name = 'sound'"), expected)


def test_fleet_rejects_model_type_without_source(spark, settings):
    with pytest.raises(ValueError, match="classification"):
        Fleet(
            spark,
            replace(
                settings, sources={"regression": settings.sources["classification"]}
            ),
        )


def test_fleet_keeps_history_and_deduplicates_alerts(spark, store, settings):
    settings = replace(settings, keep_history=True, post_alerts=True)
    for run_date in (settings.run_date, settings.run_date, date(2025, 4, 9)):
        metrics = run_fleet(spark, replace(settings, run_date=run_date))
    assert_same_rows(
        metrics.groupBy("metric_time", "run_date").count(),
        [(MONDAY, settings.run_date, 5)],
    )
    expected = [
        ("sound", 0.25),
        ("lenient", 0.1),
        ("inverted", 0.25),
        ("forgetful", 0.25),
    ]
    assert_same_rows(
        AlertOutbox(store, FLEET).posted().select("model_name", "threshold"), expected
    )


def test_outbox_posts_only_new_and_escalated_alerts(spark, store):
    def post_alerts(monitor: str, *periods: tuple) -> None:
        schema = "model_name string, metric_time timestamp, max_feature_psi double, hallucination_rate_proxy double"
        alerts = threshold_alerts(
            spark.createDataFrame([("a", *period) for period in periods], schema)
        )
        AlertOutbox(store, monitor).post(alerts, TUESDAY.date())

    post_alerts("other", (MONDAY, 0.9, 0.9))
    post_alerts("own", (MONDAY, 0.2, 0.2))
    post_alerts("own", (MONDAY, 0.3, 0.06), (TUESDAY, 0.2, None))
    post_alerts("own", (MONDAY, 0.4, 0.2), (TUESDAY, 0.2, 0.0))
    expected = [
        (1, MONDAY, "max_feature_psi", "warning"),
        (1, MONDAY, "hallucination_rate_proxy", "critical"),
        (2, MONDAY, "max_feature_psi", "critical"),
        (2, TUESDAY, "max_feature_psi", "warning"),
    ]
    posted = AlertOutbox(store, "own").posted()
    assert_same_rows(
        posted.select("posting", "metric_time", "metric_name", "severity"), expected
    )
    duplicate_alerts = spark.createDataFrame(
        posted.filter(posted["metric_time"] == TUESDAY).collect()
    )
    plan = physical_plan(AlertOutbox(store, "own").unposted(duplicate_alerts))
    assert re.search(r"PartitionFilters: .*unix_date\(utc_day#\d+\) = 20172", plan)


def test_example_settings_load():
    def load_example(name: str) -> dict:
        return json.loads(
            (Path(__file__).parent.parent / "examples" / name).read_text()
        )

    fleet = FleetSettings.from_mapping(load_example("fleet.json"))
    monitor = MonitorSettings.from_mapping(load_example("agent_monitor.json"))
    assert fleet.sources[monitor.model_type] == Source(
        monitor.baseline_table, monitor.log_table
    )


@pytest.mark.parametrize("features", [Features(["amount"], []), Features([], ["zone"])])
def test_numeric_and_categorical_features_are_scored_independently(
    spark, settings, features
):
    full_detail = Fleet(spark, settings).evaluate().detail
    subset_detail = Fleet(spark, replace(settings, features=features)).evaluate().detail
    assert not subset_detail.isEmpty()
    assert_same_rows(
        subset_detail,
        full_detail.filter(full_detail["feature_name"].isin(*features.names)),
    )
