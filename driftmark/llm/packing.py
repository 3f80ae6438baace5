"""Pack documents into training sequences, ordered along a Hilbert curve to keep similar documents together."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from driftmark.llm.columns import text_or_empty
from driftmark.llm.ordering import RangePartitioner
from driftmark.llm.tokens import CachingEncoder, to_binary_array, get_bytes_and_offsets
from driftmark.sources.scratch import checkpoint

_KEY_BITS = 62
_HASH_BUCKETS = 512
# Approximate size of each chunk of texts to encode, including a per-row allowance for the hashed feature vector.
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: sequence `length` in tokens, end-of-document `separator` id and Hilbert curve `dimensions`."""

    length: int = 1024
    separator: int = 0
    dimensions: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.length < 1 or self.separator < 0 or not 2 <= self.dimensions <= 16:
            raise ValueError(
                "packing needs a length of one or more, a separator id, and 2 to 16 dimensions"
            )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    config: PackingConfig = PackingConfig(),
    *,
    lap: Column | int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into fixed-length sequences and return one row per document piece, in sequence order.

    Each document's tokens are feature-hashed and reduced to a low-dimensional point by a fixed random projection.
    Documents are range-sorted by the Hilbert key of that point, concatenated, and split every `config.length` tokens.
    Only the final sequence can be incomplete, and the result does not depend on partitioning.
    Texts are tokenized once and their token ids are shuffled once.

    The integer `lap` is the leading sort key, so each value is a separate pass over the curve. Assign different laps
    to repeats of a document to keep them from being adjacent.

    Each piece has its document's id, `lap` and `doc_tokens`, its `start` in the document, its `length`, its `ids` as
    little-endian uint32 values, its `sequence_id` (consecutive from 0), and its `offset` in that sequence.

    A null or empty text yields only the separator, and a long text spans multiple sequences. Hilbert key ties are
    broken by id, nulls first, so large groups of duplicate texts are spread across tasks. Duplicate rows are all
    packed, consecutively. Invalid UTF-8 bytes become replacement characters. Empty input returns no rows.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(
        config.separator, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    token_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    text = make_valid_utf8(text_or_empty(text_column))
    texts = documents.select(id_column, lit(lap).cast("int"), text).toDF(
        "id", "lap", "text"
    )
    key_schema = f"id {texts.schema['id'].dataType.simpleString()}, lap int"

    encoded = texts.mapInArrow(
        lambda batches: _encode_batches(
            batches, _get_worker_encoder(broadcast_tokenizer.value), config, token_dtype
        ),
        f"{key_schema}, curve long, doc_tokens long, ids binary",
    )
    partitioner = RangePartitioner(
        checkpoint(encoded), [col("lap"), col("curve"), col("id")], col("doc_tokens")
    )
    sorted_df = partitioner.sorted("place").select("id", "lap", "ids", "place.before")
    pieces = sorted_df.mapInArrow(
        lambda batches: (
            _split_at_sequence_boundaries(chunk, config.length, token_dtype)
            for chunk in _split_batches(batches, "ids")
        ),
        f"{key_schema}, doc_tokens long, start long, length long, ids binary, sequence_id long, offset long",
    )
    return pieces.withColumnRenamed("id", id_column)


def build_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig(), padding: int = 0
) -> DataFrame:
    """Assemble `pack_documents` output into one row per sequence, with padded `ids` and `piece_lengths`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(concatenated, 4 * config.length, lit(padding.to_bytes(4, "little")))
    return pieces.groupBy("sequence_id").agg(
        padded.alias("ids"), sorted_pieces["length"].alias("piece_lengths")
    )


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates (Skilling, "Programming the Hilbert curve")."""
    axes = coordinates.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coordinates), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _get_worker_encoder(worker_state: dict) -> CachingEncoder:
    """Get or create the encoder on the broadcast value, so a worker's tasks reuse its vocabulary and word cache."""
    if "encoder" not in worker_state:
        worker_state["encoder"] = CachingEncoder(worker_state["definition"])
    return worker_state["encoder"]


def _split_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cumulative_bytes = get_bytes_and_offsets(batch[column])[1][
            :-1
        ] + 2 * _HASH_BUCKETS * np.arange(len(batch))
        _, starts, counts = np.unique(
            cumulative_bytes // _CHUNK_BYTES, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, counts)


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: CachingEncoder,
    config: PackingConfig,
    token_dtype: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for chunk in _split_batches(batches, "text"):
        ids, end_offsets = encoder.encode(chunk["text"])
        counts = np.diff(end_offsets, prepend=0)
        ids_with_separators = np.insert(
            ids.astype(token_dtype), end_offsets, config.separator
        )
        binary_ids = to_binary_array(
            ids_with_separators, np.cumsum([0, *counts + 1])
        ).cast(pa.binary())
        columns = {
            "curve": _compute_curve_keys(ids, counts, config),
            "doc_tokens": counts + 1,
            "ids": binary_ids,
        }
        yield pa.record_batch({"id": chunk["id"], "lap": chunk["lap"], **columns})
    # The worker outlives the task, so release the temporary buffers that Arrow's allocator would otherwise retain.
    pa.default_memory_pool().release_unused()


def _compute_curve_keys(
    ids: np.ndarray, counts: np.ndarray, config: PackingConfig
) -> np.ndarray:
    buckets = (ids * np.uint32(0x9E3779B1) >> 16) % _HASH_BUCKETS
    features = np.array(
        [
            np.bincount(doc, minlength=_HASH_BUCKETS)
            for doc in np.split(buckets, np.cumsum(counts)[:-1])
        ]
    )
    unit_vectors = np.sqrt(features / np.maximum(counts, 1)[:, None])
    points = unit_vectors @ np.random.default_rng(config.seed).standard_normal(
        (_HASH_BUCKETS, config.dimensions)
    )
    # Projected unit vectors are roughly standard normal, so this logistic function spreads them evenly over the grid.
    bits = _KEY_BITS // config.dimensions
    return hilbert_keys((2**bits - 1) / (1 + np.exp(-1.7 * points)), bits)


def _split_at_sequence_boundaries(
    documents: pa.RecordBatch, seq_length: int, token_dtype: np.dtype
) -> pa.RecordBatch:
    """Split documents into pieces at sequence boundaries, using the global token offset in the `before` column."""
    data, byte_offsets = get_bytes_and_offsets(documents["ids"])
    token_counts = np.diff(byte_offsets) // token_dtype.itemsize
    doc_starts = documents["before"].to_numpy()
    first_seq_ids = doc_starts // seq_length
    piece_counts = (doc_starts + token_counts - 1) // seq_length - first_seq_ids + 1
    doc_idx = np.repeat(np.arange(len(documents)), piece_counts)
    seq_ids = (
        np.arange(len(doc_idx))
        + (first_seq_ids + piece_counts - np.cumsum(piece_counts))[doc_idx]
    )
    piece_starts = np.maximum(doc_starts[doc_idx], seq_ids * seq_length)
    lengths = (
        np.minimum((doc_starts + token_counts)[doc_idx], (seq_ids + 1) * seq_length)
        - piece_starts
    )
    return pa.record_batch(
        {
            "id": documents["id"].take(doc_idx),
            "lap": documents["lap"].take(doc_idx),
            "doc_tokens": token_counts[doc_idx],
            "start": piece_starts - doc_starts[doc_idx],
            "length": lengths,
            "ids": to_binary_array(
                data.view(token_dtype).astype("<u4"), np.cumsum([0, *lengths])
            ).cast(pa.binary()),
            "sequence_id": seq_ids,
            "offset": piece_starts % seq_length,
        }
    )
