"""Probabilistic binary classifier for logs with missing, infinite and unseen values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    lit,
    percentile_approx,
    pmod,
)

from driftmark.functions.values import doubles
from driftmark.operators.deciles import SKETCH_ACCURACY
from driftmark.operators.lookup import Lookup
from driftmark.operators.reshape import categories, columns_as_doubles, unpivot_numeric
from driftmark.settings import Features

# Numeric features are encoded into 16, 8, 4 and 2 quantile bins, so adjacent bins share statistical strength.
_BINS = 16
_BIN_WIDTHS = (1, 2, 4, 8)
_PAIRED_WIDTH = 4

# Bins cannot capture how far drifted values lie outside the training range, so numeric features also get a continuous
# trend term. It spans about this much between the outer bin edges, grows logarithmically beyond them, and is clipped
# for outliers.
_TREND_SPAN = 4
_TREND_LIMIT = 8

# Size of the hashed feature space. Each term maps to one index, and each index has its own coefficient.
_NUM_HASH_FEATURES = 1 << 15
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class HashedLogisticModel:
    """Logistic regression on hashed buckets plus a continuous trend term per numeric feature.

    Rows with the same buckets are pre-aggregated before training, so the log is scanned twice and the solver iterates
    over a table whose size plateaus as the log grows. All rows have equal weight, and only `features` are used.

    Attributes:
        cuts: Ascending bin edges for each numeric feature that has training values.
        pairs: Whether to include pairwise interaction terms between buckets.
        base_rate: Fraction of positive labels; None if there are no training rows.
        effects: Log-odds coefficient for each hash index, added to `intercept`; empty if the label is constant.
        slopes: Log-odds coefficient for each trend term.
    """

    features: Features
    cuts: Mapping[str, Sequence[float]]
    pairs: bool
    base_rate: float | None = None
    intercept: float = 0.0
    effects: Sequence[float] = ()
    slopes: Sequence[float] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Features,
        label_col: str,
        pairs: bool = False,
        effect_size: float = 0.5,
    ) -> HashedLogisticModel:
        """Fit a model to predict the boolean `label_col`. `effect_size` is the prior scale of a log-odds coefficient."""
        df = df.filter(col(label_col).isNotNull())
        quantiles = percentile_approx(
            "value", [index / _BINS for index in range(1, _BINS)], SKETCH_ACCURACY
        )
        feature_quantiles = (
            unpivot_numeric(df, features.numeric)
            .groupBy("feature")
            .agg(quantiles)
            .collect()
        )
        model = cls(
            features,
            {
                features.numeric[position]: edges
                for position, edges in feature_quantiles
            },
            pairs,
        )

        aggregated = Lookup(
            model._cells(df, label_col), total=F.sum("total"), hits=F.sum("hits")
        )
        total_count = aggregated.measures["total"]
        positive_count = aggregated.measures["hits"]
        if not total_count:
            return model
        model = replace(model, base_rate=positive_count / total_count)
        return (
            model
            if positive_count in (0, total_count)
            else model._fitted(aggregated.rows, total_count, effect_size)
        )

    def with_chance(
        self, df: DataFrame, output_col: str, default: float | None = None
    ) -> DataFrame:
        """Add the predicted probability as `output_col`, falling back to `default` if there was no training data."""
        if not self.effects:
            return df.withColumn(
                output_col,
                lit(default if self.base_rate is None else self.base_rate).cast(
                    "double"
                ),
            )
        coefficients = doubles(self.effects)
        trend_cols = self._trends.values()
        base_log_odds = sum(
            (col(trend) * slope for trend, slope in zip(trend_cols, self.slopes)),
            lit(self.intercept),
        )
        # Reproduce the index that `HashingTF` assigned to each term during training.
        log_odds = aggregate(
            "_terms",
            base_log_odds,
            lambda acc, term: acc
            + coefficients[pmod(F.hash(term), _NUM_HASH_FEATURES)],
        )
        # Explode a single-element array to keep the hashing in codegen, which the lambda would otherwise prevent.
        hashed_df = self._with_inputs(df).withColumn(
            "_terms", explode(array(self._terms))
        )
        return hashed_df.withColumn(output_col, 1 / (1 + exp(-log_odds))).drop(
            "_terms", *self._buckets, *trend_cols
        )

    @property
    def _buckets(self) -> list[str]:
        """Temporary bucket column names: numeric features first, then categorical features."""
        return [
            f"_bucket_{index}"
            for index in range(
                len(self.features.numeric) + len(self.features.categorical)
            )
        ]

    @property
    def _trends(self) -> dict[str, str]:
        """Temporary trend column name for each numeric feature whose bin edges span a finite, non-zero range."""
        varying_features = [
            name
            for name, edges in sorted(self.cuts.items())
            if 0 < edges[-1] - edges[0] < math.inf
        ]
        return {name: f"_trend_{index}" for index, name in enumerate(varying_features)}

    @property
    def _terms(self) -> Column:
        """Array column containing the hash of each term in a row."""
        num_numeric = len(self.features.numeric)
        bin_cols = self._buckets[:num_numeric]
        category_cols = self._buckets[num_numeric:]
        terms = [
            f"{bucket} DIV {width}" for bucket in bin_cols for width in _BIN_WIDTHS
        ] + category_cols
        if self.pairs:
            coarse_terms = [
                f"{bucket} DIV {_PAIRED_WIDTH}" for bucket in bin_cols
            ] + category_cols
            terms += map(", ".join, combinations(coarse_terms, 2))
        hashes = ", ".join(
            f"xxhash64({index}, {term})" for index, term in enumerate(terms)
        )
        return expr(f"array({hashes})")

    def _with_inputs(self, df: DataFrame) -> DataFrame:
        raw_cols = [
            *columns_as_doubles(df, self.features.numeric).values(),
            *categories(self.features).values(),
        ]
        derived_cols = {}
        for value_col, feature in zip(self._buckets, self.features.numeric):
            edges = [f"double('{edge}')" for edge in self.cuts.get(feature, ())]
            bin_index_sql = " + ".join(
                ["0", *(f"int({value_col} > {edge})" for edge in edges)]
            )
            derived_cols[value_col] = expr(
                f"if({value_col} IS NULL OR isnan({value_col}), -{_BINS}, {bin_index_sql})"
            )
            if feature in self._trends:
                scaled_sql = f"({value_col} - {edges[len(edges) // 2]}) / ({edges[-1]} - {edges[0]})"
                trend_sql = (
                    f"{_TREND_SPAN} * asinh(nanvl(coalesce({scaled_sql}, 0D), 0D))"
                )
                derived_cols[self._trends[feature]] = expr(
                    f"greatest(least({trend_sql}, {_TREND_LIMIT}), -{_TREND_LIMIT})"
                )
        return df.withColumns(dict(zip(self._buckets, raw_cols))).withColumns(
            derived_cols
        )

    def _cells(self, df: DataFrame, label_col: str) -> DataFrame:
        """Aggregate rows by bucket into a row count (`total`), a positive count (`hits`) and mean trend values.

        The wide outer bins are split at every half unit of trend because they carry the most signal about the slope.
        """
        trend_cols = self._trends.values()
        grouped = self._with_inputs(df).groupBy(
            *self._buckets, *(floor(col(trend) * 2) for trend in trend_cols)
        )
        counts = count("*").alias("total"), count_if(label_col).alias("hits")
        return grouped.agg(*counts, *(avg(trend).alias(trend) for trend in trend_cols))

    def _fitted(
        self, aggregated_df: DataFrame, total_count: int, effect_size: float
    ) -> HashedLogisticModel:
        hashing_tf = HashingTF(
            inputCol="terms", outputCol="slots", numFeatures=_NUM_HASH_FEATURES
        )
        assembler = VectorAssembler(
            inputCols=["slots", *self._trends.values()], outputCol="features"
        )
        features_df = assembler.transform(
            hashing_tf.transform(aggregated_df.withColumn("terms", self._terms))
        )
        training_df = features_df.selectExpr(
            "features", "stack(2, 1D, hits, 0D, total - hits) AS (label, weight)"
        )
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=1 / (effect_size**2 * total_count),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        lr_model = estimator.fit(training_df.filter("weight > 0"))
        weights = lr_model.coefficients.toArray().tolist()
        return replace(
            self,
            intercept=lr_model.intercept,
            effects=weights[:_NUM_HASH_FEATURES],
            slopes=weights[_NUM_HASH_FEATURES:],
        )
