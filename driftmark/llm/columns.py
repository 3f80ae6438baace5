"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    greatest,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text_col: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(text_col), lit(""))


def words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in `text`, as defined by `words`."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def document_key(id_col: str, text_col: str) -> Column:
    """Build a null-safe join key that distinguishes different texts with the same ID."""
    return struct(
        col(id_col).alias("id"), xxhash64(text_or_empty(text_col)).alias("text_hash")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row instead of once per element inside array functions."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def running(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an array's prefix sums, or another cumulative aggregate, in O(n log n) by doubling the stride."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(
            transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a constant array that is sent to the JVM in a single call regardless of size."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
