"""Pure-Python reference implementations of the monitoring rules, used to verify the Spark code."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import datetime


def tokens(text: str | None) -> set[str]:
    """Return the distinct normalised tokens in the text."""
    long_words = (word for word in (text or "").split() if len(word) >= 4)
    return {word.strip(".,!?;:()[]{}\"'").lower() for word in long_words}


def is_supported(text: str | None, source: str | None) -> bool:
    """Return whether the text has tokens and at least 20% of them appear in the source."""
    text_tokens = tokens(text)
    return bool(text_tokens) and 5 * len(text_tokens & tokens(source)) >= len(
        text_tokens
    )


def is_ungrounded(row: dict) -> bool:
    """Return whether an agent's response is unsupported by its retrieved context (the hallucination proxy)."""
    return not is_supported(row["response"], row["retrieved_context"])


def sorted_valid_values(values: Iterable[float | None]) -> list[float]:
    """Return the non-null, non-NaN values in ascending order."""
    return sorted(
        value for value in values if value is not None and not math.isnan(value)
    )


def edges(values: Iterable[float | None]) -> list[float]:
    """Return the distinct exact deciles to use as bin edges."""
    sorted_values = sorted_valid_values(values)
    return (
        sorted(
            {
                sorted_values[max(1, -(-k * len(sorted_values) // 10)) - 1]
                for k in range(11)
            }
        )
        if sorted_values
        else []
    )


def bin_index(value: float, bin_edges: list[float]) -> int:
    """Return the value's 1-based bin index, or 0 if it is out of range."""
    return (
        min(bisect_right(bin_edges, value), len(bin_edges) - 1)
        if bin_edges[0] <= value <= bin_edges[-1]
        else 0
    )


def psi(actual: Iterable[Hashable], expected: Iterable[Hashable]) -> float:
    """Compute the population stability index between two bucketed samples."""
    histograms = Counter(actual), Counter(expected)
    proportions = [
        [max(counts[bucket] / max(counts.total(), 1), 1e-6) for counts in histograms]
        for bucket in histograms[0] | histograms[1]
    ]
    return sum(
        (p_actual - p_expected) * math.log(p_actual / p_expected)
        for p_actual, p_expected in proportions
    )


def ks(sample_a: list[float], sample_b: list[float]) -> float:
    """Compute the Kolmogorov-Smirnov statistic. Both samples must be sorted in ascending order."""
    return max(
        abs(
            bisect_right(sample_a, x) / len(sample_a)
            - bisect_right(sample_b, x) / len(sample_b)
        )
        for x in sample_a + sample_b
    )


def hour_of(row: dict) -> datetime:
    """Truncate the row's event timestamp to the UTC hour."""
    return row["event_ts"].replace(minute=0, second=0, microsecond=0)


def day_of(row: dict) -> datetime:
    """Truncate the row's event timestamp to the UTC day."""
    return hour_of(row).replace(hour=0)


def group_dated_rows(
    rows: Iterable[dict], key: Callable[[dict], Hashable]
) -> dict[Hashable, list[dict]]:
    """Group log rows by `key`, skipping rows with a null event timestamp."""
    groups = defaultdict(list)
    for row in rows:
        if row["event_ts"] is not None:
            groups[key(row)].append(row)
    return dict(groups)
