"""Assign numeric values to decile bins computed from a baseline."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    element_at,
    get,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    transform,
    when,
)

from driftmark.functions.values import bin_name, bin_number, doubles, is_missing_number
from driftmark.operators.deciles import approximate_deciles, compute_exact_edges
from driftmark.operators.lookup import Lookup
from driftmark.operators.reshape import (
    OverlappingGroups,
    columns_as_doubles,
    unpivot_numeric,
)

# Fewer edges than this produce a single bin, which cannot show drift.
MIN_EDGES = 3


class Bins:
    """Numeric feature bins for a single baseline, or for multiple baselines identified by `keys`.

    `edges` has one row per baseline and feature, with `keys`, `feature_name` and an ascending `edges` array. Features
    with fewer than `MIN_EDGES` edges have no bins.
    """

    def __init__(
        self, edges: DataFrame, names: Sequence[str], keys: Sequence[str] = ()
    ) -> None:
        self.names = list(names)
        self.keys = list(keys)
        features = collect_list(struct(*edges.drop(*keys).columns)).alias("features")
        self._baselines = Lookup(
            edges.filter(f"size(edges) >= {MIN_EDGES}").groupBy(*keys).agg(features)
        )

    @classmethod
    def exact(
        cls,
        baseline: DataFrame,
        names: Sequence[str],
        keys: Sequence[str] = (),
        overlap: OverlappingGroups | None = None,
    ) -> Bins:
        """Build bins from a baseline using `compute_exact_edges`."""
        return cls(compute_exact_edges(baseline, names, keys, overlap), names, keys)

    @classmethod
    def sketched(
        cls, baseline: DataFrame, names: Sequence[str], keys: Sequence[str] = ()
    ) -> Bins:
        """Build bins from a baseline using `approximate_deciles`."""
        deciles = approximate_deciles(baseline, names, keys)
        return cls(
            deciles.select(
                *keys, "feature_name", array_distinct("deciles").alias("edges")
            ),
            names,
            keys,
        )

    @property
    def edges(self) -> DataFrame:
        """The input edge rows, filtered to features that have bins."""
        return self._baselines.rows.select(*self.keys, inline("features"))

    def with_edges(self, df: DataFrame) -> DataFrame:
        """Add `edges` by left joining on `keys` and `feature_name`. Features without bins get null."""
        join_keys = [*self.keys, "feature_name"]
        return self._baselines.join(
            df, join_keys, "left", part=self.edges.select(*join_keys, "edges")
        )

    def binned_values(self, df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Unpivot like `unpivot_numeric`, but return each value's `bin` number. Features without bins are dropped."""
        if self.keys:
            # Zip before exploding so each value carries only its own feature's edges. This matters with hundreds of features.
            all_values = array(*columns_as_doubles(df, self.names).values())
            pairs = posexplode(
                arrays_zip(all_values.alias("value"), col("_all_edges").alias("edges"))
            )
            values = (
                self._with_all_edges(df)
                .select(*keep_cols, pairs.alias("feature", "pair"))
                .select("*", "pair.*")
            )
        else:
            feature_edges = element_at(self._constant_edges, col("feature") + 1)
            values = unpivot_numeric(df, self.names, keep_cols).withColumn(
                "edges", feature_edges
            )
        valid_values = values.filter(
            "edges IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)"
        )
        return valid_values.select(
            *keep_cols, "feature", bin_number("value", "edges").alias("bin")
        )

    def with_buckets(self, df: DataFrame) -> DataFrame:
        """Add `<feature>_bucket` for each feature: null if the value is missing or the feature has no bins."""
        has_bin = col("_edges").isNotNull() & ~is_missing_number(col("_value"))
        binned = self._with_all_edges(df)
        for index, (name, value) in enumerate(
            columns_as_doubles(df, self.names).items()
        ):
            binned = (
                binned.withColumns(
                    {"_value": value, "_edges": get("_all_edges", index)}
                )
                .withColumn("_bin", bin_number("_value", "_edges"))
                .withColumn(f"{name}_bucket", when(has_bin, bin_name("_bin")))
            )
        return binned.drop("_all_edges", "_value", "_edges", "_bin")

    def _with_all_edges(self, df: DataFrame) -> DataFrame:
        """Add the edges of all features as one column, so there is one lookup per row instead of one per value."""
        if self.keys:
            return self._baselines.join(df, self.keys, "left", part=self._all_edges)
        return df.withColumn("_all_edges", self._constant_edges)

    @cached_property
    def _all_edges(self) -> DataFrame:
        edges_by_name = map_from_arrays("features.feature_name", "features.edges")
        ordered_edges = transform(lit(self.names), lambda name: edges_by_name[name])
        return self._baselines.rows.select(
            *self.keys, ordered_edges.alias("_all_edges")
        )

    @cached_property
    def _constant_edges(self) -> Column:
        """The edges as a literal array, which avoids a join. A single baseline has at most eleven edges per feature."""
        ((all_edges,),) = self._all_edges.collect()
        return array(*map(doubles, all_edges))


def list_exact_edges(baseline: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per feature and distinct exact edge, flagging whether the feature has enough edges to be scored."""
    edges = compute_exact_edges(baseline, names).select(
        "*", posexplode("edges").alias("position", "edge")
    )
    return edges.selectExpr(
        "feature_name",
        "position + 1 AS edge_number",
        "edge",
        "value_count",
        f"size(edges) >= {MIN_EDGES} AS usable",
    )


def list_approximate_deciles(baseline: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per feature and approximate decile, from 0 to 10."""
    deciles = approximate_deciles(baseline, names)
    return deciles.select(
        "feature_name", posexplode("deciles").alias("decile", "edge"), "value_count"
    )
