"""Extract the main text of web pages, using a decision tree to classify text blocks as content or boilerplate."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, xxhash64

from driftmark.llm.columns import text_or_empty
from driftmark.llm.decision_tree import DecisionTree
from driftmark.llm.labelled_pages import generate_labelled_pages
from driftmark.llm.text_blocks import compute_block_features, extract_text_blocks

_MAX_DEPTH = 8
_MIN_LEAF_SHARE = 0.002


def train_extractor(labelled_df: DataFrame, max_pages: int = 1000) -> DecisionTree:
    """Train a custom extractor from rows of `html` (the full page) and `article_html` (its main content).

    Collects at most `max_pages` rows to the driver, sampled by hash. Nulls are treated as empty strings. If the
    training data has no text blocks, the tree rejects every block.
    """
    pages = labelled_df.select(
        text_or_empty("html").alias("page"),
        text_or_empty("article_html").alias("article"),
    )
    return _fit_tree(
        pages.orderBy(xxhash64("page", "article")).limit(max_pages).collect()
    )


def extract_main_text(
    pages: DataFrame, tree: DecisionTree | None = None, *, html_column: str = "html"
) -> DataFrame:
    """Add each page's main `text` and its length in code points, `n_chars`, without a shuffle.

    Each page is split in full into a flat list of blocks. `tree` classifies each block by its surrounding markup and
    by its own and its neighbours' word counts and link densities. Content blocks are joined in page order with a
    single space. The default tree is trained on the labelled pages bundled with the package.

    Null or empty HTML and pages without an article produce an empty string. Malformed markup is parsed on a
    best-effort basis in linear time. Duplicate rows are processed independently. Empty input returns no rows.
    """
    tree = tree or _fit_tree(generate_labelled_pages())

    def extract_page_text(page: str) -> str:
        blocks = extract_text_blocks(page)
        return " ".join(
            block.text
            for block, is_content in zip(
                blocks, tree.predict(compute_block_features(blocks))
            )
            if is_content
        )

    @arrow_udf("string")
    def extract_text_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py().decode(errors="replace")) for page in html],
            pa.string(),
        )

    extracted_df = pages.withColumn(
        "text", extract_text_udf(text_or_empty(html_column).cast("binary"))
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def _fit_tree(labelled_pages: Iterable[tuple[str, str]]) -> DecisionTree:
    features = [compute_block_features([])]
    labels = []
    for page, article in labelled_pages:
        blocks, article_texts = extract_text_blocks(page), {
            block.text for block in extract_text_blocks(article)
        }
        features.append(compute_block_features(blocks))
        labels += [block.text in article_texts for block in blocks]
    min_leaf = max(round(_MIN_LEAF_SHARE * len(labels)), 2)
    return DecisionTree.fit(
        np.concatenate(features), np.array(labels, bool), _MAX_DEPTH, min_leaf
    )
