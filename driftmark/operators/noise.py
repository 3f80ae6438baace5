"""Monte Carlo estimates of the drift caused by sampling noise alone."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, pandas_udf, sort_array

from driftmark.functions.scores import SHARE_FLOOR
from driftmark.operators.profile import NUMERIC, BaselineProfile

# Round scores before comparing so floating-point error cannot push a PSI above an equal simulated one.
_DECIMALS = 11


def with_noise_floor(
    scores: DataFrame,
    profile: BaselineProfile,
    quantile: float = 0.95,
    trials: int = 1000,
) -> DataFrame:
    """Add the noise floor `noise_psi` to numeric drift scores, and flag a `psi` that exceeds it as `above_noise`.

    The noise floor is the given `quantile` of the PSI of `value_count` values sampled from the baseline itself. Bin
    counts are multinomial, so the cost of a trial is independent of sample size. The usual chi-square approximation
    does not apply: low-traffic periods have empty bins, which dominate their score.
    """
    bin_sizes = sort_array(collect_list("row_count")).alias("bin_sizes")
    bins = (
        profile.buckets.where(col("feature_type") == NUMERIC)
        .groupBy(*profile.feature_key)
        .agg(bin_sizes)
    )
    noise_psi = _make_noise_quantile_udf(quantile, trials)("value_count", "bin_sizes")
    return (
        scores.join(bins, profile.feature_key)
        .withColumns(
            {
                "psi": F.round("psi", _DECIMALS),
                "noise_psi": F.round(noise_psi, _DECIMALS),
            }
        )
        .withColumn("above_noise", col("psi") > col("noise_psi"))
        .drop("bin_sizes")
    )


def _make_noise_quantile_udf(quantile: float, trials: int) -> Callable[..., Column]:
    def simulate(value_count: int, bin_sizes: tuple[int, ...]) -> float:
        shares = np.array(bin_sizes) / sum(bin_sizes)
        # Seed from the input so the result is deterministic across task retries.
        draws = np.random.default_rng(value_count).multinomial(
            value_count, shares, trials
        )
        actual = np.maximum(draws / value_count, SHARE_FLOOR)
        expected = np.maximum(shares, SHARE_FLOOR)
        simulated_psi = ((actual - expected) * np.log(actual / expected)).sum(axis=1)
        return np.quantile(simulated_psi, quantile, method="inverted_cdf")

    @pandas_udf("double")
    def noise_quantile_udf(value_counts: pd.Series, bin_sizes: pd.Series) -> pd.Series:
        inputs = list(zip(value_counts, map(tuple, bin_sizes)))
        quantile_by_input = {args: simulate(*args) for args in set(inputs)}
        return pd.Series([quantile_by_input[args] for args in inputs], dtype=float)

    return noise_quantile_udf
