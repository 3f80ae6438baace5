"""Tokenisation and text checks for the response quality metrics."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    btrim,
    coalesce,
    concat,
    exists,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
    when,
)

# Raw tokens need at least this many code points; the punctuation below is then stripped from both ends.
MIN_RAW_TOKEN_LENGTH = 4
EDGE_PUNCTUATION = ".,!?;:()[]{}\"'"

# Minimum percentage of a text's tokens that must appear in the source for the text to count as supported.
SUPPORT_PERCENT = 20

# Phrases that express certainty.
CERTAINTY_PHRASES = (
    "always",
    "never",
    "guaranteed",
    "definitely",
    "certainly",
    "proven",
    "without a doubt",
)

# Tokens are delimited by Unicode whitespace and the four ASCII separators; Java's \s matches only a subset.
_RAW_TOKEN_PATTERN = (
    rf"[^\t\n\x0B\f\r\x1C\x1D\x1E\x1F\x85\p{{Z}}]{{{MIN_RAW_TOKEN_LENGTH},}}"
)
_WORD_CHARACTERS = r"\p{L}\p{Nd}\p{M}_"

# Searching the source once per raw token is quadratic, so longer texts go straight to the token set comparison.
_MAX_SEARCHED_TOKENS = 100


def _pieces(text: Column) -> Column:
    return regexp_extract_all(text, lit(_RAW_TOKEN_PATTERN), 0)


def _normalise_token(raw_token: Column) -> Column:
    return lower(btrim(raw_token, lit(EDGE_PUNCTUATION)))


def words(text: Column) -> Column:
    """Tokenise `text`, preserving order and duplicates. Null yields an empty array.

    Length is checked before punctuation is stripped, so 'cat.' yields 'cat' while 'cat' is dropped.
    """
    return transform(_pieces(coalesce(text, lit(""))), _normalise_token)


def tokens(text: Column) -> Column:
    """Return the distinct tokens in `text`."""
    return array_distinct(words(text))


def count_shared_tokens(text_tokens: Column, source: Column) -> Column:
    """Count the distinct `text_tokens` that also appear as tokens in the `source` text."""
    return size(array_intersect(words(source), text_tokens))


def meets_support_threshold(shared_count: Column, total_count: Column) -> Column:
    """Check whether `shared_count` is at least `SUPPORT_PERCENT` percent of a positive `total_count`."""
    return (total_count > 0) & (
        shared_count.cast("long") * 100 >= total_count.cast("long") * SUPPORT_PERCENT
    )


def is_supported(text: Column, source: Column) -> Column:
    """Check whether `source` contains enough of the tokens in `text`. Never null; false if either input is null.

    Tokenising the source is the most expensive step of a monitoring run, so a fast path skips it for most texts.
    A raw token that is already normalised and appears between spaces in the source is always shared, and a text
    has no more normalised tokens than raw tokens, which gives a lower bound on the overlap. The full token sets are
    compared only when that bound is below the threshold.
    """

    def has_sufficient_overlap(raw_tokens: Column) -> Column:
        required_score = size(raw_tokens).cast("long") * SUPPORT_PERCENT

        def add_match_score(acc: Column, raw_token: Column) -> Column:
            is_exact_match = source.contains(concat(lit(" "), raw_token, lit(" "))) & (
                raw_token == _normalise_token(raw_token)
            )
            return when((acc < required_score) & is_exact_match, acc + 100).otherwise(
                acc
            )

        def compare_token_sets(token_set: Column) -> Column:
            return meets_support_threshold(
                count_shared_tokens(token_set, source), size(token_set)
            )

        is_short = size(raw_tokens) <= _MAX_SEARCHED_TOKENS
        passes_fast_path = is_short & (
            aggregate(raw_tokens, lit(0).cast("long"), add_match_score)
            >= required_score
        )
        text_tokens = array_distinct(transform(raw_tokens, _normalise_token))
        return (required_score > 0) & (
            passes_fast_path | exists(array(text_tokens), compare_token_sets)
        )

    # `exists` over a single-element array acts as a let binding, so the value is evaluated only once.
    return (
        text.isNotNull()
        & source.isNotNull()
        & exists(array(array_distinct(_pieces(text))), has_sufficient_overlap)
    )


def is_overconfident(
    text: Column, phrases: Sequence[str] = CERTAINTY_PHRASES
) -> Column:
    """Check whether `text` contains any of `phrases` as whole words, ignoring ASCII case. False for null.

    A match must not be adjacent to a Unicode letter, digit or underscore. Combining marks count as part of their
    base letter.
    """
    if not phrases:
        return lit(False)
    alternatives = "|".join(map(re.escape, phrases))
    first_chars = re.escape(
        "".join(phrase[0] + phrase[0].swapcase() for phrase in phrases)
    )
    suffixes = "|".join(re.escape(phrase[1:]) for phrase in phrases)
    # The cheap prefilter rejects most texts before word boundaries are checked.
    prefilter_pattern = rf"[{first_chars}](?i:{suffixes})"
    whole_word_pattern = rf"(?i)(?:^|[^{_WORD_CHARACTERS}])\p{{M}}*+(?:{alternatives})(?![{_WORD_CHARACTERS}])"
    return (
        text.isNotNull()
        & text.rlike(prefilter_pattern)
        & text.rlike(whole_word_pattern)
    )


def is_blank(text: Column) -> Column:
    """Check whether `text` is null or contains only spaces, tabs and line breaks."""
    return text.isNull() | ~text.rlike(r"[^ \t\n\r]")
