"""Baseline maintenance: persist baseline profiles and refresh stale baselines."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from driftmark.functions.scores import NORMAL
from driftmark.operators.lookup import Lookup
from driftmark.operators.measures import PREDICTION_COLUMNS
from driftmark.operators.profile import CATEGORICAL, BaselineProfile
from driftmark.operators.reshape import union_all
from driftmark.plans.monitor import Monitor
from driftmark.settings import Features, MonitorSettings
from driftmark.sources.store import Store
from driftmark.sources.tables import read_table

PROFILE_TABLE = "baseline_profile"
REFRESHED_BASELINE_TABLE = "refreshed_baseline"


def freeze_profile(
    store: Store, profile: BaselineProfile, table: str = PROFILE_TABLE
) -> DataFrame:
    """Persist a profile for later runs to score against, and return the stored rows."""
    return store.overwrite(table, profile.to_table())


def get_or_create_profile(
    store: Store,
    load_baseline: Callable[[], DataFrame],
    features: Features,
    keys: Sequence[str] = (),
    approximate: bool = False,
    table: str = PROFILE_TABLE,
) -> BaselineProfile:
    """Return the stored profile, calling `load_baseline` to build and persist one only if none exists.

    Jobs that accumulate bucket counts over time need this to keep bin edges stable across restarts.
    """
    profile_df = store.read(table) if store.exists(table) else None
    stored_features = profile_df and set(
        map(
            tuple,
            profile_df.select("feature_name", "feature_type").distinct().collect(),
        )
    )
    if not stored_features:
        profile_df = freeze_profile(
            store,
            BaselineProfile.build(load_baseline(), features, keys, approximate),
            table,
        )
    elif missing_features := [
        name
        for name in features.categorical
        if (name, CATEGORICAL) not in stored_features
    ]:
        raise ValueError(
            f"{table} was frozen without {', '.join(missing_features)}, so all their categories would count as new"
        )
    return BaselineProfile.from_table(profile_df, features, keys)


def refresh_baseline(
    spark: SparkSession, settings: MonitorSettings, table: str | None = None
) -> DataFrame:
    """Write and return a new baseline: existing rows within the lookback window plus log periods with normal status.

    `origin` records each row's source. Periods that the previous refresh took from the log are replaced rather than
    duplicated. The old baseline is never modified and cannot be the target `table`. The default table name is
    `refreshed_baseline_<run date>`, with a numeric suffix if needed to avoid overwriting the input.
    """
    if settings.dedupe_requests:
        raise ValueError(
            "a baseline is renewed from whole rows; deduplicate the tables first"
        )
    store = Store(spark, settings.output)
    baseline_files = set(read_table(spark, settings.baseline_table).inputFiles())

    def is_input_table(name: str) -> bool:
        return store.exists(name) and not baseline_files.isdisjoint(
            store.read(name).inputFiles()
        )

    if table is None:
        base_name = f"{REFRESHED_BASELINE_TABLE}_{settings.run_date:%Y%m%d}"
        table = next(
            name
            for name in chain([base_name], (f"{base_name}_{n}" for n in count(2)))
            if not is_input_table(name)
        )
    elif is_input_table(table):
        raise ValueError(
            f"{store.name(table)} is the old baseline, so it cannot take the new one"
        )

    monitor = Monitor(spark, settings)
    normal_metrics = monitor.evaluate().metrics.filter(col("overall_status") == NORMAL)
    normal_periods = Lookup(
        normal_metrics.select(
            "metric_time", *(col("model_name").alias(key) for key in monitor.keys)
        )
    )
    old_baseline = monitor.baseline()
    if "origin" in old_baseline.columns:
        old_baseline = old_baseline.withColumn(
            "metric_time", when(col("origin") == "log", monitor.period(old_baseline))
        )
        old_baseline = normal_periods.join(
            old_baseline, monitor.period_key, "left_anti"
        )
    sources = {
        "baseline": old_baseline,
        "log": normal_periods.join(monitor.log(), monitor.period_key, "left_semi"),
    }
    new_baseline = union_all(
        df.withColumn("origin", lit(name)) for name, df in sources.items()
    )
    return store.overwrite(
        table, new_baseline.drop(*monitor.period_key, *PREDICTION_COLUMNS.values())
    )
