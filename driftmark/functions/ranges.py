"""Order-preserving numeric bucketing for computing ranks without a global sort of each feature.

Exact deciles and the Kolmogorov-Smirnov distance both start from a histogram of log-scale bands, select the few
candidate ranges, and subdivide them until each is small enough to sort in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

BANDS_PER_DOUBLING = 32
SLICES = 4096

# Maximum number of values per range to sort in a single task.
SORT_LIMIT = 1_000_000

# Double magnitudes lie between 2^-1074 and 2^1024, so shifted exponents are positive and less than twice this offset.
_EXPONENT_SHIFT = 1100


def log_band(value_col: str) -> Column:
    """Return the log-scale band index of the double column `value_col`. The mapping is monotonically non-decreasing.

    Bands are data-independent and there are fewer than 140,000 of them. Zero and each infinity get their own
    band.
    """
    magnitude = (
        f"least(log2(abs({value_col})) + {_EXPONENT_SHIFT}, {2 * _EXPONENT_SHIFT})"
    )
    return expr(f"int(signum({value_col}) * {magnitude} * {BANDS_PER_DOUBLING})")


def slice_index(
    value_col: str, low_col: str, high_col: str, num_slices: int | str = SLICES
) -> Column:
    """Return the index of `value_col` among `num_slices` equal-width slices between `low_col` and `high_col`.

    The endpoints always fall into different slices and a band contains fewer than 2^48 doubles, so repeated slicing
    converges to single values. With `SLICES` slices, this takes at most four passes.
    """
    return expr(
        f"if({low_col} < {high_col}, floor(({value_col} - {low_col}) / ({high_col} - {low_col}) * {num_slices}), 0)"
    )


def range_aggregates(value_col: str = "value") -> list[Column]:
    """Return the count, min and max aggregate expressions for a range."""
    return [
        expr("count(*) AS size"),
        expr(f"min({value_col}) AS low"),
        expr(f"max({value_col}) AS high"),
    ]
