"""Mix data sources using weights that vary over the course of training."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    element_at,
    explode_outer,
    greatest,
    least,
    lit,
    nullif,
    sequence,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from driftmark.functions.values import temp_column_name
from driftmark.llm.columns import array_literal, let, text_or_empty, word_count
from driftmark.llm.ordering import RangePartitioner
from driftmark.operators.lookup import Lookup

_CURVE_TYPE = "struct<weights: array<double>, areas: array<double>>"


@dataclass(frozen=True)
class Curriculum:
    """Per-source weight schedules and the word budget for a training mix.

    A schedule lists a source's weights at evenly spaced points from the start of training to the end, linearly
    interpolated; a single value is a constant weight. Sources not in `named` are assigned a schedule from `cycle`
    round-robin by rank, where all sources are ranked in code point order with nulls last.

    The mix contains `budget` times the corpus word count, allocated in proportion to each schedule's integral.
    Each source is capped at `max_epochs` epochs, and the excess is redistributed to the others by weight.
    """

    named: Mapping[str | None, Sequence[float]] = field(default_factory=dict)
    cycle: Sequence[Sequence[float]] = ((1.0,),)
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        schedules = [*self.cycle, *self.named.values()]
        if not self.cycle or not all(
            schedule and all(0 <= w < math.inf for w in schedule)
            for schedule in schedules
        ):
            raise ValueError("every schedule needs finite weights of zero or more")
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "the budget cannot be negative, and there must be at least one epoch"
            )


def mix(
    documents: DataFrame,
    curriculum: Curriculum,
    *,
    cut_at_target: bool = False,
    keep_unused: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the documents in training order, with one row per document for each epoch in which it is sampled.

    Each source is a stream of documents in a seeded order that repeats every epoch. The integral of its schedule
    gives the cumulative words required at any point in training, and the inverse maps each document's midpoint to a
    `position` from 0 to 1. The result is range-partitioned and sorted by `position`. The other added columns are
    `epoch`, `source_rank` (rank within each epoch), `size` (word count), `taken` (words used by this sample), and
    the source's `source_size` and `target`.

    Documents are not split by default, so a source can miss its target by up to half a document. `cut_at_target`
    truncates the last document to meet the target exactly. `keep_unused` appends unsampled documents with null
    `epoch` and `position` and a `taken` of 0.

    Null is treated as its own source, and null text has zero words. Zero-word documents are sampled at their offset
    in the stream, so they are never sampled if the whole source has no words. Duplicate rows are separate documents.
    Ties in position are broken by source, then stream order. The result is deterministic regardless of input
    partitioning. Empty input returns no rows.
    """
    size_col, offset_col, source_key_col, plan_col, sample_col = (
        temp_column_name(documents, name)
        for name in ("words", "place", "source", "plan", "reading")
    )
    text = text_or_empty(text_column)
    partitioner = RangePartitioner(
        documents.withColumn(size_col, word_count(text)),
        [xxhash64(lit(curriculum.seed), id_column), col(id_column), xxhash64(text)],
        col(size_col),
        group=col(source_column).cast("string"),
    )
    sources = _sources(partitioner.group_sizes(), curriculum)
    target = least(
        _words_per_weight(sources, curriculum) * col("weight"),
        curriculum.max_epochs * col("size"),
    )
    plans_df = sources.rows.select(
        struct("group").alias(source_key_col),
        struct("size", "curve", target.alias("target")).alias(plan_col),
    )
    df = partitioner.sorted(offset_col).withColumn(
        source_key_col, struct(col(source_column).cast("string").alias("group"))
    )
    samples = _readings(
        col(offset_col)["before"],
        col(size_col),
        col(plan_col),
        curriculum.max_epochs,
        cut_at_target,
    )
    explode = explode_outer if keep_unused else F.explode
    df = sources.join(df, [source_key_col], part=plans_df).withColumn(
        sample_col, explode(samples)
    )

    sampled_words = col(sample_col)["taken"]
    output_columns = {
        "size": col(size_col),
        "source_size": col(plan_col)["size"],
        "target": col(plan_col)["target"],
        "source_rank": col(offset_col)["rank"],
        "epoch": col(sample_col)["epoch"],
        "taken": coalesce(sampled_words, lit(0)),
        "position": col(sample_col)["position"],
    }
    if cut_at_target:
        output_columns[text_column] = when(
            sampled_words < col(size_col), _truncate_to_words(text, sampled_words)
        ).otherwise(col(text_column))
    sort_keys = [
        col("position").asc_nulls_last(),
        source_column,
        "epoch",
        "source_rank",
    ]
    df = df.withColumns(output_columns).drop(
        size_col, offset_col, source_key_col, plan_col, sample_col
    )
    return df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def _sources(sizes_df: DataFrame, curriculum: Curriculum) -> Lookup:
    """Build a lookup of each source's `size`, integrated schedule (`curve`) and total integral (`weight`)."""
    source = col("group")
    ranked_df = RangePartitioner(
        sizes_df, [source.isNull().cast("int"), source], lit(0)
    ).sorted("place")
    schedule_idx = (col("place.rank") % len(curriculum.cycle)).cast("int")
    if curriculum.named:
        name_matches = transform(
            array_literal(curriculum.named, "string"),
            lambda name: name.eqNullSafe(source),
        )
        named_position = nullif(array_position(name_matches, True), lit(0)).cast("int")
        schedule_idx = coalesce(
            named_position + len(curriculum.cycle) - 1, schedule_idx
        )
    curve = array_literal(
        map(_integrate_schedule, [*curriculum.cycle, *curriculum.named.values()]),
        _CURVE_TYPE,
    )[schedule_idx]
    sources_df = ranked_df.select(
        "group",
        "size",
        curve.alias("curve"),
        element_at(curve["areas"], -1).alias("weight"),
    )
    return Lookup(sources_df, size=F.sum("size"))


def _integrate_schedule(schedule: Sequence[float]) -> dict[str, list[float]]:
    """Return a schedule's weights and the cumulative trapezoidal area at each point."""
    weights = [float(weight) for weight in schedule] * (2 if len(schedule) == 1 else 1)
    segment_areas = (
        (left + right) / 2 / (len(weights) - 1) for left, right in pairwise(weights)
    )
    return {"weights": weights, "areas": list(accumulate(segment_areas, initial=0.0))}


def _words_per_weight(sources: Lookup, curriculum: Curriculum) -> float:
    """Compute the words allocated per unit of weight after redistributing the excess from capped sources."""
    budget = curriculum.budget * (sources.measures["size"] or 0)
    max_words = curriculum.max_epochs * col("size")
    rate = 0.0
    # Decimal sums are order-independent, which keeps reruns bit-for-bit identical.
    weight = col("weight").cast("decimal(38, 20)")
    while True:
        is_capped = rate * col("weight") >= max_words
        capped_words, uncapped_weight = sources.rows.agg(
            F.sum(when(is_capped, max_words)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_rate := (budget - (capped_words or 0)) / float(uncapped_weight))
            <= rate
        ):
            return rate
        rate = next_rate


def _readings(
    word_offset: Column,
    size: Column,
    plan: Column,
    max_epochs: int,
    cut_at_target: bool,
) -> Column:
    """Return `epoch`, `taken` and `position` for each time a document is sampled within its source's target."""
    target = F.round(plan["target"]).cast("long")

    def start_offset(epoch: Column) -> Column:
        return epoch * plan["size"] + word_offset

    def build_sample(epoch: Column) -> Column:
        sampled_words = (
            least(size, target - start_offset(epoch)) if cut_at_target else size
        )
        position = _progress_at_share(
            plan["curve"], (start_offset(epoch) + sampled_words / 2) / target
        )
        return struct(
            epoch.alias("epoch"),
            sampled_words.alias("taken"),
            position.alias("position"),
        )

    margin = 0 if cut_at_target else size / 2
    epochs = F.filter(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: start_offset(epoch) + margin < target,
    )
    return transform(epochs, build_sample)


def _progress_at_share(curve: Column, share: Column) -> Column:
    """Return the training progress at which `share` of a source's target has been consumed.

    Weights are piecewise linear, so inverting their integral means solving a quadratic within one segment.
    """
    weights, areas = curve["weights"], curve["areas"]
    n_segments = F.size(weights) - 1
    target_area = share * element_at(areas, -1)

    def solve_segment(segment: Column) -> Column:
        start_weight = weights[segment]
        slope = weights[segment + 1] - weights[segment]
        remaining_area = (target_area - areas[segment]) * n_segments
        weight_at_target = sqrt(
            greatest(start_weight * start_weight + 2 * slope * remaining_area, lit(0.0))
        )
        return (
            segment
            + coalesce(
                try_divide(2 * remaining_area, start_weight + weight_at_target),
                lit(0.0),
            )
        ) / n_segments

    return let(
        least(F.size(F.filter(areas, lambda area: area <= target_area)), n_segments)
        - 1,
        solve_segment,
    )


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    return array_join(
        F.slice(split(text, r"(?<=\S)(?=\s)"), 1, n_words.cast("int")), ""
    )
