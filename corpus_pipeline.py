"""Corpus pipeline from raw documents to packed training sequences: filter, deduplicate, sanitise, mix and pack.

Each stage takes a Spark session, the previous stage's output and the input table directory. Every stage except the
last preserves its input columns; extra columns pass through unchanged regardless of their names. IDs and sources may
be null, texts may be any length, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, length, row_number, struct

from driftmark.functions.values import quoted
from driftmark.llm.columns import document_key
from driftmark.llm.curriculum import mix
from driftmark.llm.packing import pack_documents
from driftmark.llm.queries import (
    STANDARD_CURRICULUM,
    build_piece_report,
    fit_standard_classifier,
    get_standard_tokenizer_path,
)
from driftmark.llm.sanitising import sanitise
from driftmark.llm.simhash import drop_near_duplicates
from driftmark.sources.scratch import shared_folder, unique_name
from driftmark.sources.tables import load

_INPUT_COLUMNS = ("doc_id", "text", "source")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as low quality by their labelled neighbours, and null or wordless texts.

    Documents with a tied vote are kept, and duplicate rows get the same prediction. If there are no usable labels,
    all documents are kept.
    """
    classifier = fit_standard_classifier(docs, sf_dir)
    return _apply_preserving_columns(
        docs, lambda df: classifier.score(df).filter(col("predicted") == 1)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping exactly one row with the first ID in each near-duplicate cluster.

    Null and wordless texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2).select(
        *map(quoted, docs.columns)
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and the terms that reveal it, then recompute `n_chars`.

    No rows are dropped. Null and empty texts are unchanged, and duplicate rows are masked identically.
    """
    return _apply_preserving_columns(docs, sanitise).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match each source's weight, in curriculum order.

    Null is treated as its own source, null texts have zero weight, and duplicate rows are sampled independently.
    """
    return _apply_preserving_columns(docs, lambda df: mix(df, STANDARD_CURRICULUM))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split token IDs into pieces that fill 1,024-token sequences, keeping related documents together.

    Each copy of a duplicated document is assigned to a different pass (`lap`) over the ordering curve, so no text is
    followed by its own copy. Different texts that share an ID, such as null, are not duplicates and are not forced
    into one task. A null or empty text yields only the separator token, and ties on the curve are broken by ID.
    """
    copy_index = (
        row_number().over(
            Window.partitionBy(document_key("doc_id", "text")).orderBy("doc_id")
        )
        - 1
    )
    return build_piece_report(
        pack_documents(docs, get_standard_tokenizer_path(), lap=copy_index)
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", remove_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    work_dir: str | None = None,
    resume_after: str | None = None,
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage writes Parquet to a new subdirectory of `work_dir` named after the stage, and the next stage reads from
    it, so losing an executor never recomputes an earlier stage. `work_dir` defaults to a new path under the shared
    checkpoint directory.

    To resume an interrupted run, pass its last completed stage's directory as `resume_after`, along with a new
    `work_dir`. Only the remaining stages run, and the previous run's files are left untouched.
    """
    work_dir = work_dir or f"{shared_folder(spark)}/{unique_name('corpus')}"
    docs = (
        spark.read.parquet(resume_after)
        if resume_after
        else load(spark, sf_dir, "documents")
    )
    for name, stage in _get_remaining_stages(resume_after) if resume_after else STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def _get_remaining_stages(stage_dir: str) -> list[tuple[str, Callable]]:
    stage_names = [name for name, _ in STAGES]
    completed_stage = stage_dir.rstrip("/").rpartition("/")[2]
    if completed_stage not in stage_names:
        raise ValueError(
            f"{stage_dir} is not named for one of the stages {stage_names}"
        )
    return STAGES[stage_names.index(completed_stage) + 1 :]


def _apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `operator` and return the columns of `docs`, nesting extra columns in a struct to avoid name collisions."""
    passthrough = struct(
        *(quoted(name) for name in docs.columns if name not in _INPUT_COLUMNS)
    ).alias("others")
    return (
        operator(docs.select(*_INPUT_COLUMNS, passthrough))
        .select(*_INPUT_COLUMNS, "others.*")
        .select(*map(quoted, docs.columns))
    )
