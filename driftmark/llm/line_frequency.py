"""Quality rules: per-document text signals and removal of boilerplate lines repeated across a host's documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from driftmark.functions.values import temp_column_name
from driftmark.llm.columns import WORD_PATTERN, document_key, let, text_or_empty, words
from driftmark.operators.lookup import Lookup
from driftmark.sources.scratch import checkpoint

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_NGRAM_SIZE = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate removal and document filtering.

    A line is removed if it appears in more than `max_documents` of a host's documents, regardless of the host's size.
    A document fails the base checks if it has fewer than `min_words` words, or more than `max_repeat_percent` of them
    in repeated n-grams. It is flagged `depleted` if boilerplate removal leaves fewer than `min_words` words, or less
    than `min_share_left` of the original count.
    """

    max_documents: int = 5
    min_words: int = 10
    max_repeat_percent: int = 20
    min_share_left: float = 0.25


def apply_quality_rules(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Remove per-host boilerplate lines from each document, and add a `kept` flag and the metrics behind it.

    Columns describing the original text: `n_words`; `word_chars` (code points in words); `n_symbols` (occurrences of
    `#*$%&|<>`); `n_dup_lines` (lines that contain a word and duplicate an earlier line); `n_repeat_words` (words in
    repeated 5-grams); and `base_failed`. Columns describing the removal: `n_lines_removed`, `n_words_left` and
    `depleted`.

    Lines are compared after lowercasing, normalising numbers and collapsing whitespace. Document frequency counts
    distinct texts, so copies and duplicate rows count once: a widely copied article is left to deduplication rather
    than treated as boilerplate. Counting shuffles only hashes, and map-side aggregation handles hot hosts and lines.
    Selecting only the flags shuffles no text, regardless of corpus size.

    Null hosts are grouped as one host. Blank lines are never removed. Null and empty texts are unchanged, have zero
    words and are not kept. Cost is O(n log n) in text length. Ids may be null or duplicated. A count equal to a
    threshold passes. Empty input returns no rows.
    """
    key_col, removed_col, signals_col, remaining_col = (
        temp_column_name(documents, name)
        for name in ("key", "removed", "signals", "left")
    )
    text = text_or_empty(text_column)
    keyed_df = documents.withColumn(key_col, document_key(id_column, text_column))
    host_hash = xxhash64(col(host_column).isNull(), host_column)
    hashed_df = checkpoint(
        keyed_df.select(
            col(key_col).alias("key"),
            host_hash.alias("host"),
            _hash_lines(text).alias("lines"),
        )
    )
    signals_df = keyed_df.withColumn(signals_col, text_signals(text))
    df = Lookup(
        _find_boilerplate_lines(hashed_df, thresholds).toDF(key_col, removed_col)
    ).join(signals_df, [key_col], "left")

    n_words = col(signals_col)["n_words"]
    removed_indices = col(removed_col)["numbers"]
    df = df.withColumn(
        remaining_col, n_words - coalesce(col(removed_col)["words"], lit(0))
    )
    is_repetitive = (
        100 * col(signals_col)["n_repeat_words"]
        > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    min_remaining_words = greatest(
        lit(thresholds.min_words), thresholds.min_share_left * n_words
    )
    is_depleted = removed_indices.isNotNull() & (
        col(remaining_col) < min_remaining_words
    )
    retained_indices = array_except(
        sequence(lit(0), regexp_count(text, lit("\n"))), removed_indices
    )
    output_columns = {
        text_column: when(
            removed_indices.isNotNull(), _select_lines(text, retained_indices)
        ).otherwise(col(text_column)),
        **{name: col(signals_col)[name] for name in SIGNALS},
        "base_failed": base_failed,
        "n_lines_removed": coalesce(array_size(removed_indices), lit(0)).cast("long"),
        "n_words_left": col(remaining_col),
        "depleted": is_depleted,
        "kept": ~base_failed & ~is_depleted,
    }
    return df.withColumns(output_columns).drop(
        key_col, removed_col, signals_col, remaining_col
    )


def text_signals(text: Column) -> Column:
    """Compute a struct of the `SIGNALS` for a non-null text column."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_signals(tokens: Column) -> Column:
        values = (
            size(tokens),
            length(concat_ws("", tokens)),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            let(
                lines,
                lambda non_blank: size(non_blank) - size(array_distinct(non_blank)),
            ),
            when(
                size(tokens) > _NGRAM_SIZE,
                let(_hash_ngrams(tokens), _count_repeated_ngram_words),
            ).otherwise(0),
        )
        return struct(
            *(value.cast("long").alias(name) for name, value in zip(SIGNALS, values))
        )

    return let(words(text), compute_signals)


def _hash_ngrams(tokens: Column) -> Column:
    starts = sequence(lit(0), size(tokens) - _NGRAM_SIZE)
    return transform(
        starts,
        lambda start: xxhash64(
            *(tokens[start + offset] for offset in range(_NGRAM_SIZE))
        ),
    )


def _count_repeated_ngram_words(ngram_hashes: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting by hash makes duplicates adjacent. Each repeated n-gram contributes only its words before the next one
    starts, so overlaps are counted once.
    """

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, lit(_NGRAM_SIZE))
        )
        return aggregate(word_counts, lit(0), lambda acc, x: acc + x)

    indexed_ngrams = transform(
        ngram_hashes,
        lambda ngram, start: struct(ngram.alias("hash"), start.alias("start")),
    )
    has_repeats = size(array_distinct(ngram_hashes)) < size(ngram_hashes)
    return when(
        has_repeats,
        let(let(sort_array(indexed_ngrams), find_repeated_starts), count_covered_words),
    ).otherwise(0)


def _hash_lines(text: Column) -> Column:
    """Return the index (`number`), hash (`line`) and word count (`words`) of each non-blank normalised line."""

    def build_line_struct(line: Column, index: Column) -> Column:
        n_words = octet_length(line) - octet_length(replace(line, lit(" "))) + 1
        return when(
            line != "",
            struct(
                index.alias("number"),
                xxhash64(line).alias("line"),
                n_words.alias("words"),
            ),
        )

    normalised = regexp_replace(lower(text), r"[\x20\t\x0B\f\r]{2,}|[\t\x0B\f\r]", " ")
    lines = transform(
        split(regexp_replace(normalised, "[0-9]+", "0"), "\n"), lambda line: trim(line)
    )
    return array_compact(transform(lines, build_line_struct))


def _find_boilerplate_lines(
    hashed_df: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the boilerplate line indices (`numbers`) and their word count (`words`) for each affected document."""
    doc_frequency = count_distinct("key.text_hash")
    lines_df = hashed_df.select("key", "host", inline("lines"))
    frequent_df = (
        lines_df.groupBy("host", "line")
        .agg(doc_frequency.alias("texts"))
        .filter(col("texts") > thresholds.max_documents)
    )
    boilerplate_df = Lookup(frequent_df.select("host", "line")).join(
        lines_df, ["host", "line"], "left_semi"
    )
    doc_lines = collect_set(struct("number", "words"))
    n_words = aggregate(doc_lines["words"], lit(0), lambda acc, x: acc + x)
    return boilerplate_df.groupBy("key").agg(
        struct(doc_lines["number"].alias("numbers"), n_words.alias("words"))
    )


def _select_lines(text: Column, indices: Column) -> Column:
    return let(
        split(text, "\n"),
        lambda lines: array_join(transform(indices, lambda i: lines[i]), "\n"),
    )
