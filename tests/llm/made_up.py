"""Synthetic documents for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import physical_plan

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Names that the operators use for their output and intermediate columns.
COLLIDING_COLUMNS = (
    "key _key size _size _words place _place range _range _task group _source _plan _reading position epoch target "
    "spans _spans _hits _removed _signals _left kept root fingerprint id ids score predicted shard slot count node "
    "_slot _parts _salt"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate deterministic pseudo-random text from synthetic words."""
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocab_size)) for _ in range(num_words))


def word(number: int) -> str:
    """Encode a number as a unique lowercase word."""
    return "".join(
        ("ka", "lo", "mi", "ne", "pu", "ra", "so", "ti", "vu", "we")[int(digit)]
        for digit in str(number)
    )


def make_documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, source) tuples."""
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None], source: str = "web"
) -> DataFrame:
    """Create one document per text, with the same source and sequential IDs starting at 0."""
    return make_documents(
        spark, [(doc_id, text, source) for doc_id, text in enumerate(texts)]
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty, blank and very long texts, duplicates and extreme IDs."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\n", None),
        (4, generate_text(1, 40), None),
        (5, generate_text(1, 40), "b"),
        (6, generate_text(2, 30), "b"),
        (6, generate_text(2, 30), "b"),
        (None, generate_text(3, 20), "a"),
        (-(2**63), "Ünï😀code İ ΟΔΟΣ", "😀"),
        (2**63 - 1, generate_text(4, 60_000), "a"),
    ]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add every column in `COLLIDING_COLUMNS` with the literal value "mine"."""
    return df.withColumns({name: lit("mine") for name in COLLIDING_COLUMNS})


def assert_passed_through(result: DataFrame, *output_columns: str) -> None:
    """Assert that column names are unique and all colliding columns except `output_columns` are unchanged."""
    assert len(set(result.columns)) == len(result.columns)
    passthrough = [name for name in COLLIDING_COLUMNS if name not in output_columns]
    assert [tuple(row) for row in result.select(*passthrough).distinct().collect()] == [
        ("mine",) * len(passthrough)
    ]


def uses_python_udf(result: DataFrame) -> bool:
    """Check whether the DataFrame's physical plan contains a Python UDF."""
    return bool(re.search("EvalPython|InPandas|InArrow", physical_plan(result)))
