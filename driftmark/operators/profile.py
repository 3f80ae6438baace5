"""Baseline profiles (bucket edges and shares) and drift scoring of logs against them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    flatten,
    get,
    lit,
    sort_array,
    substring_index,
    when,
)

from driftmark.functions.values import bin_name
from driftmark.operators.binning import Bins
from driftmark.operators.psi import compute_psi, with_shares
from driftmark.operators.reshape import (
    OverlappingGroups,
    unpivot_categorical,
    union_all,
    with_feature_names,
)
from driftmark.settings import Features

NUMERIC, CATEGORICAL = "numeric", "categorical"


@dataclass(frozen=True)
class BaselineProfile:
    """The baseline statistics needed to score drift for all features.

    Attributes:
        keys: Non-null columns that identify a baseline, e.g. one per agent. If empty, all rows form one baseline.
        bins: The bins of the numeric features; None if there are no such features.
        buckets: `keys`, `feature_name`, `feature_type`, `bucket` and `row_count`.
    """

    features: Features
    keys: tuple[str, ...]
    bins: Bins | None
    buckets: DataFrame

    @classmethod
    def build(
        cls,
        baseline: DataFrame,
        features: Features,
        keys: Sequence[str] = (),
        approximate: bool = False,
        overlap: OverlappingGroups | None = None,
    ) -> BaselineProfile:
        """Profile a baseline. If given, `overlap` supplies the `keys`, and a row may belong to multiple groups."""
        bins, count_dfs = None, []
        if features.numeric:
            bins, counts = (
                _compute_approximate_bins if approximate else _compute_exact_bins
            )(baseline, features.numeric, keys, overlap)
            count_dfs.append(counts)
        if features.categorical or not count_dfs:
            count_dfs.append(count_by_category(baseline, features, keys, overlap))
        return cls(features, tuple(keys), bins, union_all(count_dfs))

    @classmethod
    def from_table(
        cls, table: DataFrame, features: Features, keys: Sequence[str] = ()
    ) -> BaselineProfile:
        """Restore a profile from the output of `to_table`."""
        all_edges = flatten(collect_list(array("lower_edge", "upper_edge")))
        by_feature = table.filter(col("feature_type") == NUMERIC).groupBy(
            *keys, "feature_name"
        )
        edges = by_feature.agg(sort_array(array_distinct(all_edges)).alias("edges"))
        bins = Bins(edges, features.numeric, keys) if features.numeric else None
        return cls(
            features, tuple(keys), bins, table.drop("lower_edge", "upper_edge", "share")
        )

    @property
    def feature_key(self) -> list[str]:
        """The columns that identify one feature of one baseline."""
        return [*self.keys, "feature_name", "feature_type"]

    def with_categories(
        self, names: Sequence[str], counts: DataFrame
    ) -> BaselineProfile:
        """Return a copy with extra categorical features, given their `count_by_category` output grouped by `keys`."""
        features = replace(
            self.features, categorical=[*self.features.categorical, *names]
        )
        return replace(
            self, features=features, buckets=union_all([self.buckets, counts])
        )

    def to_table(self) -> DataFrame:
        """Export the profile with one row per bucket, including the lower and upper edges of numeric buckets."""
        df = self.shares(
            self.buckets.withColumn("metric_time", lit(None).cast("timestamp"))
        )
        if self.bins is None:
            df = df.withColumn("edges", lit(None).cast("array<double>"))
        else:
            df = self.bins.with_edges(df)
        bin_number = when(
            col("feature_type") == NUMERIC,
            substring_index("bucket", "_", -1).try_cast("int"),
        )
        bounds = get("edges", bin_number - 1).alias("lower_edge"), get(
            "edges", bin_number
        ).alias("upper_edge")
        return df.select(*self.feature_key, "bucket", *bounds, "row_count", "share")

    def count(self, log: DataFrame) -> DataFrame:
        """Count log rows per `metric_time`, feature and bucket."""
        group_cols = [*self.keys, "metric_time"]
        count_dfs = []
        if self.bins is not None:
            count_dfs.append(_count_by_bin(log, self.bins, group_cols))
        if self.features.categorical or not count_dfs:
            count_dfs.append(count_by_category(log, self.features, group_cols))
        return union_all(count_dfs)

    def add_up(self, counts: DataFrame) -> DataFrame:
        """Sum the results of `count` across batches."""
        return counts.groupBy(*self.feature_key, "metric_time", "bucket").agg(
            F.sum("row_count").alias("row_count")
        )

    def shares(self, *counts: DataFrame) -> DataFrame:
        """Union results of `count` or the profile's `buckets`, and apply `with_shares`."""
        return with_shares(
            union_all(counts),
            self.feature_key,
            few_buckets=not self.features.categorical,
        )

    def score_counts(self, counts: DataFrame) -> DataFrame:
        """Run `compute_psi` for every period and feature in the result of `count`."""
        return compute_psi(self.shares(counts, self.buckets), self.feature_key)

    def score(self, log: DataFrame) -> DataFrame:
        """Run `compute_psi` for every feature and `metric_time` that has values in the log."""
        return self.score_counts(self.count(log))


def _compute_exact_bins(
    baseline: DataFrame,
    names: Sequence[str],
    keys: Sequence[str],
    overlap: OverlappingGroups | None,
) -> tuple[Bins, DataFrame]:
    """Compute exact bins, deriving the baseline's bin counts from the edge ranks to avoid another scan."""
    bins = Bins.exact(baseline, names, keys, overlap)
    exploded_bins = bins.edges.selectExpr(
        "*", "explode(sequence(1, size(edges) - 1)) AS bin"
    )
    counts = exploded_bins.selectExpr(
        "*",
        "if(bin < size(edges) - 1, below[bin], value_count) - below[bin - 1] AS count",
    )
    return bins, _as_buckets(
        counts.withColumn("bucket", bin_name("bin")), keys, NUMERIC
    )


def _compute_approximate_bins(
    baseline: DataFrame,
    names: Sequence[str],
    keys: Sequence[str],
    overlap: OverlappingGroups | None,
) -> tuple[Bins, DataFrame]:
    baseline = overlap.assign(baseline) if overlap else baseline
    bins = Bins.sketched(baseline, names, keys)
    return bins, _count_by_bin(baseline, bins, keys)


def _count_by_bin(df: DataFrame, bins: Bins, group_cols: Sequence[str]) -> DataFrame:
    counts = (
        bins.binned_values(df, group_cols)
        .groupBy(*group_cols, "feature", "bin")
        .count()
    )
    return _as_buckets(
        with_feature_names(counts, bins.names).withColumn("bucket", bin_name("bin")),
        group_cols,
        NUMERIC,
    )


def count_by_category(
    df: DataFrame,
    features: Features,
    group_cols: Sequence[str],
    overlap: OverlappingGroups | None = None,
) -> DataFrame:
    """Compute `row_count` per group, categorical feature and `bucket`."""
    id_cols = overlap.by if overlap else group_cols
    counts = (
        unpivot_categorical(df, features, id_cols)
        .groupBy(*id_cols, "feature", "bucket")
        .count()
    )
    if overlap:
        counts = (
            overlap.assign(counts)
            .groupBy(*group_cols, "feature", "bucket")
            .agg(F.sum("count").alias("count"))
        )
    return _as_buckets(
        with_feature_names(counts, features.categorical), group_cols, CATEGORICAL
    )


def _as_buckets(
    counts: DataFrame, group_cols: Sequence[str], feature_type: str
) -> DataFrame:
    return counts.selectExpr(
        *group_cols,
        "feature_name",
        f"'{feature_type}' AS feature_type",
        "bucket",
        "count AS row_count",
    )
