"""Column expressions for drift scores and threshold-based statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_contains, expr, when

NORMAL = "normal"
WARNING = "warning"
CRITICAL = "critical"

# Proportions are clamped to this minimum so that an empty bucket contributes a large but finite amount.
SHARE_FLOOR = 1e-6


def psi_term(actual: str, expected: str) -> Column:
    """Return one bucket's contribution to the population stability index (PSI).

    `actual` and `expected` are SQL expressions for the bucket's proportions. Null is treated as an empty bucket.
    """
    actual = f"greatest({actual}, {SHARE_FLOOR}D)"
    expected = f"greatest({expected}, {SHARE_FLOOR}D)"
    return expr(f"({actual} - {expected}) * ln({actual} / {expected})")


def threshold_status(
    value: Column, warn: Column | float, crit: Column | float
) -> Column:
    """Classify a metric against its warning and critical thresholds. Null values are classified as normal."""
    return when(value >= crit, CRITICAL).when(value >= warn, WARNING).otherwise(NORMAL)


def worst_status(*statuses: Column) -> Column:
    """Return the most severe of the given statuses."""
    status_array = array(*statuses)
    return (
        when(array_contains(status_array, CRITICAL), CRITICAL)
        .when(array_contains(status_array, WARNING), WARNING)
        .otherwise(NORMAL)
    )
