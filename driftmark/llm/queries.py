"""Predefined reports, each applying one operator to a full standard table in a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from driftmark.llm.columns import text_or_empty
from driftmark.llm.curriculum import Curriculum, mix
from driftmark.llm.embedding_cells import cluster_embeddings
from driftmark.llm.extraction import extract_main_text
from driftmark.llm.line_frequency import SIGNALS, apply_quality_rules
from driftmark.llm.neighbour_voting import KnnClassifier
from driftmark.llm.packing import pack_documents
from driftmark.llm.sanitising import DETECTORS, GENERALISED, REMOVED, sanitise
from driftmark.llm.sharding import assign_shards
from driftmark.llm.simhash import cluster_by_simhash
from driftmark.sources.tables import load

# Sources are assigned average weights of 5, 2 and 1 round-robin. The mix shifts towards the highest during training.
STANDARD_CURRICULUM = Curriculum(
    cycle=((4.5, 5.5), (2.0,), (1.5, 0.5)), budget=1.0, max_epochs=3
)
STANDARD_TOKENIZER = "byte_bpe_50k.json"


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII entity counts by kind, a digest of the entity spans, and all sanitised spans."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: list[str]) -> Column:
        spans = concat(*map(filter_spans, kinds))
        return array_join(
            transform(spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])),
            ",",
        )

    entity_kinds = [detector.kind for detector in DETECTORS]
    return sanitise(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in entity_kinds
        ),
        sha2(format_spans(entity_kinds), 256).alias("base_sha256"),
        format_spans([*entity_kinds, GENERALISED, REMOVED]).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 1,024-token sequences, with a checksum of its token ids."""
    return build_piece_report(
        pack_documents(
            load(spark, data_dir, "documents"), get_standard_tokenizer_path()
        )
    ).drop("lap", "ids")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, epoch count and first position under the standard curriculum."""
    mixed = mix(
        load(spark, data_dir, "documents"),
        STANDARD_CURRICULUM,
        cut_at_target=True,
        keep_unused=True,
    )
    per_document = mixed.groupBy(
        "doc_id", "size", "source_size", "target", "source", "source_rank"
    ).agg(
        F.sum("taken").alias("taken"),
        count("epoch").alias("readings"),
        F.min("position").alias("first_position"),
    )
    return per_document.drop("source", "source_rank")


def line_frequency_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, source boilerplate removal counts, and whether it passes the filter."""
    quality_df = apply_quality_rules(load(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id", *SIGNALS, "base_failed", "kept", "n_lines_removed", "n_words_left"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(load(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight byte-balanced shards. `grown_shard` is null as adding a shard needs a full reshard."""
    return assign_shards(load(spark, data_dir, "documents"), shards=8).select(
        "doc_id",
        "size",
        crc32(text_or_empty("text").cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its cluster at a Hamming distance of at most 2."""
    return cluster_by_simhash(
        load(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster within its label, at a cosine similarity of at least 0.93."""
    return cluster_embeddings(load(spark, data_dir, "embeddings"), threshold=0.93)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    documents = load(spark, data_dir, "documents")
    scored = fit_standard_classifier(documents, data_dir).score(documents)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def fit_standard_classifier(documents: DataFrame, data_dir: str) -> KnnClassifier:
    """Fit a classifier on two thirds of the labels in `data_dir`, holding out the rest for evaluation."""
    return KnnClassifier.fit(
        documents,
        load(documents.sparkSession, data_dir, "labels").filter(~_is_held_out()),
    )


def get_standard_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the byte-level tokenizer's path in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], STANDARD_TOKENIZER
    )


def build_piece_report(pieces: DataFrame) -> DataFrame:
    """Add a CRC32 checksum of the token ids to the output of `pack_documents`."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "lap",
        "ids",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
