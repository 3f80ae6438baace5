"""Tests for tokenisation, groundedness and overconfidence detection. All text is synthetic."""

import random
import sys

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, decode, lit, lpad, size, unhex

from driftmark.functions.text import is_blank, is_overconfident, is_supported, tokens
from tests import plain_rules
from tests.made_up_tables import SPACES, WORDS
from tests.support import evaluate


def test_token_length_is_checked_before_stripping_punctuation(spark):
    texts = [
        "cat. cat dog",
        "....",
        "(Hello) HELLO, hello",
        "\u0130\u0130\u0130",
        "\U0001f600" * 3,
        "",
        None,
    ]
    assert evaluate(spark, tokens, "string", texts) == [
        ["cat"],
        [""],
        ["hello"],
        [],
        [],
        [],
        [],
    ]


def test_token_delimiters_match_unicode_whitespace(spark):
    code_points_df = spark.range(sys.maxunicode + 1).filter(
        "id < 13000 OR id BETWEEN 65000 AND 66000"
    )
    character = decode(unhex(lpad(F.hex("id"), 8, "0")), "UTF-32")
    delimiters_df = code_points_df.filter(
        size(tokens(concat(lit("left"), character, lit("right")))) == 2
    )
    assert {row.id for row in delimiters_df.collect()} == {
        cp for cp in range(sys.maxunicode) if chr(cp).isspace()
    }


def test_tokens_and_support_match_reference_implementation_on_random_text(spark):
    rng = random.Random(3)
    alphabet = "aAb.,'()\u03a3\u03c3\u0130\u00df\u0301\U0001d400-"

    def generate_text() -> str:
        words = [
            *WORDS,
            *("".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(12)),
        ]
        return "".join(
            rng.choice(SPACES) + rng.choice(words) for _ in range(rng.randrange(25))
        )

    pairs = [(generate_text(), generate_text()) for _ in range(4000)]
    df = spark.createDataFrame(pairs, "text string, source string")
    actual = df.select(
        tokens(col("text")), is_supported(col("text"), col("source"))
    ).collect()
    expected = [
        (sorted(plain_rules.tokens(text)), plain_rules.is_supported(text, source))
        for text, source in pairs
    ]
    assert [
        (sorted(text_tokens), supported) for text_tokens, supported in actual
    ] == expected
    assert 0.2 < sum(supported for _, supported in expected) / len(expected) < 0.8


def test_is_supported_requires_at_least_20_percent_token_overlap(spark):
    cases = [
        ("aaaa bbbb cccc dddd eeee", "x aaaa x", True),
        ("aaaa bbbb cccc dddd eeee ffff", "x aaaa x", False),
        ("aaaa Aaaa aaaa, bbbb cccc dddd eeee ffff", "x aaaa Aaaa aaaa, x", False),
        ("cat.", "x cat x", False),
        ("cat.", "CAT,", True),
        ("!!!!", "....", True),
        ("a b c", "a b c", False),
        ("word", None, False),
        (None, "word", False),
    ]
    df = spark.createDataFrame(cases, "text string, source string, expected boolean")
    assert (
        df.filter(
            ~is_supported(col("text"), col("source")).eqNullSafe(col("expected"))
        ).collect()
        == []
    )


def test_is_supported_counts_overlap_at_end_of_long_text(spark):
    suffix = " ".join(f"shared{i}" for i in range(1000))
    text, source = (
        " ".join(f"{stem}{i}" for i in range(4000)) for stem in ("own", "other")
    )
    rows = [
        (f"{text} {suffix}", f"{source} {suffix}"),
        (f"extra {text} {suffix}", f"{source} {suffix}"),
    ]
    df = spark.createDataFrame(rows, "text string, source string")
    assert [
        row[0] for row in df.select(is_supported(col("text"), col("source"))).collect()
    ] == [True, False]


@pytest.mark.parametrize(
    ("flagged", "texts"),
    [
        (
            True,
            [
                "always",
                "NEVER,",
                "never-ending",
                "it is Without a Doubt so",
                "(proven)",
                "a\u200bnever",
            ],
        ),
        (
            True,
            [
                "\U0001f600never\U0001f600",
                "\u2764\ufe0fnever",
                "nevertheless\ncertainly",
            ],
        ),
        (False, ["nevertheless", "unproven", "_always", "never2"]),
        (False, ["without  a doubt", "without\u00a0a doubt", "", None]),
        (
            False,
            [
                "\u00e9never",
                "e\u0301never",
                "never\u0301",
                "\U0001d400never",
                "never\U0001d400",
                "\u0663never",
            ],
        ),
        (False, ["alway\u017f", "\u4e0dnever"]),
    ],
)
def test_is_overconfident_matches_whole_words_only(spark, flagged, texts):
    assert evaluate(spark, is_overconfident, "string", texts) == [flagged] * len(texts)


def test_custom_phrases_are_matched_literally(spark):
    texts = ["it is 100% (sure)", "a.b", "axb", "always"]
    flags = evaluate(
        spark,
        lambda text: is_overconfident(text, ["100% (sure)", "a.b", "^"]),
        "string",
        texts,
    )
    assert flags == [True, True, False, False]


def test_is_blank_matches_null_empty_and_ascii_whitespace(spark):
    assert (
        evaluate(spark, is_blank, "string", [None, "", " \t\r\n", "NULL", "\u00a0"])
        == [True] * 3 + [False] * 2
    )
