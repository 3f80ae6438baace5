"""Document quality classification using weighted k-nearest neighbours in a latent semantic analysis (LSA) space."""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, count, xxhash64

from driftmark.llm.columns import text_or_empty
from driftmark.llm.ordering import sample_by_hash
from driftmark.operators.lookup import Lookup

# Character classes for the shape trigram features. Non-ASCII bytes are treated as lowercase letters.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t\r\v\f",
    "\n",
    ".,;:'\"()-",
    "!?",
)
_BYTE_TO_CLASS = bytes(
    (
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES)
                if chr(byte) in chars
            ),
            7,
        )
        if byte < 128
        else 0
    )
    for byte in range(256)
)
_NUM_WORD_BUCKETS = 512
_NUM_SHAPE_TRIGRAMS = 8**3
_NUM_TERMS = _NUM_WORD_BUCKETS + _NUM_SHAPE_TRIGRAMS + 3
_PRODUCTS_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class KnnClassifier:
    """A fitted k-NN model: the LSA `projection`, the projected training vectors (`voters`) and their `labels`."""

    projection: np.ndarray
    voters: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_labelled: int = 8000,
        dimensions: int = 48,
        neighbours: int = 9,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> KnnClassifier:
        """Fit on documents labelled 0 or 1, ignoring other label values and labels with no matching document.

        At most `max_labelled` documents are sampled by id hash, which bounds the data collected to the driver (4 KB
        each) and later broadcast. The LSA components are the top singular vectors of the sample's TF-IDF matrix.
        Multiple labels for a document are averaged. Documents with no words are never used as neighbours.
        """
        if min(max_labelled, dimensions, neighbours) < 1:
            raise ValueError("max_labelled, dimensions and neighbours must be positive")
        texts = documents.select(
            col(id_column).alias("id"),
            text_or_empty(text_column).cast("binary").alias("text"),
        )
        doc_labels = labels.select(
            col(id_column).alias("id"), col(label_column).cast("double").alias("label")
        )
        doc_labels = (
            doc_labels.filter(col("label").isin(0, 1))
            .groupBy("id")
            .agg(avg("label").alias("label"))
        )
        labelled = Lookup(
            doc_labels.join(texts.hint("merge"), "id", "left_semi"), rows=count("*")
        )
        sampled_labels = sample_by_hash(
            labelled.rows, xxhash64("id"), max_labelled, labelled.measures["rows"]
        )

        @arrow_udf("binary")
        def vectorise(texts: pa.Array) -> pa.Array:
            return pa.array(
                [term_weights(text.as_py()).tobytes() for text in texts], pa.binary()
            )

        examples = texts.join(broadcast(sampled_labels), "id").select(
            "id", "label", vectorise("text").alias("terms")
        )
        sample = (
            examples.groupBy("id", "label")
            .agg(F.min("terms").alias("terms"))
            .toArrow()
            .sort_by("id")
        )
        terms = _to_term_matrix(
            np.frombuffer(row.as_py(), np.float32) for row in sample["terms"]
        )
        projection = _fit_lsa_projection(terms, dimensions)
        has_words = terms.any(axis=1)
        return cls(
            projection,
            _l2_normalise(terms @ projection)[has_words],
            sample["label"].to_numpy()[has_words],
            neighbours,
        )

    def score(self, documents: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add a `score` column in [0, 1] and a `predicted` column that is 1 when the score is at least 0.5.

        Each full text is compared with every training vector, in blocks and without a shuffle. The score is the mean
        label of the `neighbours` nearest vectors, including ties with the k-th, weighted by cosine similarity.
        Null texts and texts with no words score 0. If the model has no training vectors, all texts score 0.5.
        Scores depend only on the text, so duplicate rows get the same score. Empty input returns no rows.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (self.projection, self.voters, self.labels)
        )
        neighbours = self.neighbours

        @arrow_udf("double")
        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(_score_texts(texts, *broadcast_model.value, neighbours))

        # Mark the UDF nondeterministic to prevent predicate pushdown on the score, which would evaluate it twice.
        score = score_batch.asNondeterministic()(
            text_or_empty(text_column).cast("binary")
        )
        return documents.withColumn("score", score).withColumn(
            "predicted", (col("score") >= 0.5).cast("int")
        )


def term_weights(text: bytes) -> np.ndarray:
    """Return the square-root term frequencies of a UTF-8 text, in three equally weighted feature groups.

    Hashed words capture language and topic. Character-class trigrams distinguish prose from symbols, all-caps text
    and lists. The last group counts word bigrams that are new, repeated, or made of the same word twice.
    """
    words = np.fromiter(map(crc32, text.lower().split()), np.int64)
    if not len(words):
        return np.zeros(_NUM_TERMS, np.float32)
    classes = np.frombuffer(
        (b" " + text + b" ").translate(_BYTE_TO_CLASS), np.uint8
    ).astype(np.uint16)
    differs_from_prev = words[1:] != words[:-1]
    bigrams = np.sort((words[:-1] << 31 ^ words[1:])[differs_from_prev])
    num_repeated = np.count_nonzero(bigrams[1:] == bigrams[:-1])
    num_doubled = len(differs_from_prev) - len(bigrams)
    frequencies = (
        np.bincount(words % _NUM_WORD_BUCKETS, minlength=_NUM_WORD_BUCKETS)
        / len(words),
        np.bincount(
            classes[:-2] << 6 | classes[1:-1] << 3 | classes[2:],
            minlength=_NUM_SHAPE_TRIGRAMS,
        )
        / len(text),
        np.array([len(words) - num_repeated - num_doubled, num_repeated, num_doubled])
        / len(words),
    )
    return np.sqrt(np.concatenate(frequencies), dtype=np.float32)


def _score_texts(
    texts: pa.Array,
    projection: np.ndarray,
    train_vectors: np.ndarray,
    labels: np.ndarray,
    neighbours: int,
) -> np.ndarray:
    """Compute the cosine-weighted k-NN score of each UTF-8 text."""
    scores = np.full(len(texts), 0.5)
    if not len(train_vectors):
        return scores
    kth = -min(neighbours, len(train_vectors))
    block_size = max(_PRODUCTS_PER_BLOCK // max(len(train_vectors), _NUM_TERMS), 1)
    for start in range(0, len(texts), block_size):
        terms = _to_term_matrix(
            term_weights(text.as_py()) for text in texts[start : start + block_size]
        )
        similarities = (
            _l2_normalise(terms.astype(np.float64) @ projection) @ train_vectors.T
        )
        kth_similarity = np.partition(similarities, kth, axis=1)[:, [kth]]
        text_idx, neighbour_idx = np.nonzero(
            similarities > np.maximum(kth_similarity - 1e-12, 0)
        )
        total_weight = np.bincount(
            text_idx, similarities[text_idx, neighbour_idx], len(terms)
        )
        weighted_sum = np.bincount(
            text_idx,
            similarities[text_idx, neighbour_idx] * labels[neighbour_idx],
            len(terms),
        )
        scores[start : start + block_size] = weighted_sum / np.where(
            total_weight > 0, total_weight, 1
        )
    return scores.round(9)


def _to_term_matrix(rows: Iterable[np.ndarray]) -> np.ndarray:
    return np.fromiter(rows, np.dtype((np.float32, _NUM_TERMS)))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _fit_lsa_projection(terms: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a matrix that applies IDF weighting and then projects onto the top right singular vectors."""
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    _, eigenvectors = np.linalg.eigh((terms.T @ terms) * np.outer(idf, idf))
    return (
        idf[:, None] * eigenvectors[:, ::-1][:, : min(dimensions, len(terms))]
    ).astype(np.float32)
