"""Drift, response quality and performance monitoring for ML models and LLM agents on Spark."""

from driftmark.plans.fleet import Fleet, run_fleet
from driftmark.plans.monitor import Monitor, run_monitor, run_monitors
from driftmark.settings import (
    Columns,
    Features,
    FleetSettings,
    MonitorSettings,
    Output,
    Source,
    Thresholds,
)

__all__ = [
    "Columns",
    "Features",
    "Fleet",
    "FleetSettings",
    "Monitor",
    "MonitorSettings",
    "Output",
    "Source",
    "Thresholds",
    "run_fleet",
    "run_monitor",
    "run_monitors",
]
