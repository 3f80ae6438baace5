"""Tests for main-text extraction on synthetic pages that the decision tree was not trained on."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest

from driftmark.llm.decision_tree import DecisionTree
from driftmark.llm.extraction import extract_main_text, train_extractor
from driftmark.llm.queries import page_main_text
from driftmark.llm.text_blocks import (
    FEATURES,
    compute_block_features,
    extract_text_blocks,
)
from tests.llm.made_up import (
    assert_passed_through,
    generate_text,
    with_colliding_columns,
)
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_records,
    collect_rows,
    table_records,
)

PAGES_SCHEMA = "page_id long, url string, html string"
LINKS = " | ".join(f'<a href="/{i}">{generate_text(i, 2)}</a>' for i in range(5))


def extract_texts(spark, pages, tree=None) -> list[str]:
    df = spark.createDataFrame(
        [(page_id, None, page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [
        text for (text,) in collect_rows(extract_main_text(df, tree).select("text"))
    ]


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a<b>b</b> c<br>d<p>e</p>f", ["ab c d", "e", "f"]),
        (
            "<P>x &lt;b&gt; &amp;amp; &#x1F600;&nbsp;&#0233;\n y</P>",
            ["x <b> &amp; 😀 é y"],
        ),
        (
            '<title>t</title><script>var p = "</p><p>no";</script><STYLE>p{}</style >yes<!-- <p>no -->',
            ["yes"],
        ),
        ('<p title="a > b">1 < 2 <3</p>', ["1 < 2 <3"]),
        (
            "<div hidden>no</div><svg/><p style='display: none'>no<p>yes<select><option>no</select>",
            ["yes"],
        ),
        ("<!DOCTYPE html><![odd[ x ]]></nothing>yes<script>never closed", ["yes"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=[
        "inline",
        "references",
        "scripts",
        "brackets",
        "hidden",
        "broken",
        "huge number",
    ],
)
def test_blocks_contain_only_visible_text(page, blocks):
    assert [block.text for block in extract_text_blocks(page)] == blocks


def test_features_describe_a_block_and_its_neighbours():
    blocks = extract_text_blocks(
        '<nav><a href="/">a b</a></nav><article><p>c <a href="/">d</a> e f</p><h2>g</h2></article>'
    )
    assert dict(zip(FEATURES, compute_block_features(blocks)[1])) == {
        "words": 4,
        "link_density": 0.25,
        "previous_words": 2,
        "previous_link_density": 1,
        "next_words": 1,
        "next_link_density": 0,
        "is_heading": 0,
        "in_furniture": 0,
        "in_article": 1,
        "page_has_article": 1,
        "container_share": 1,
        "container_has_title": 0,
    }


def test_decision_tree_generalises_to_held_out_rows():
    features = np.random.default_rng(0).random((2000, 3))
    labels = (features[:, 0] > 0.3) & (features[:, 2] < 0.6)
    tree = DecisionTree.fit(features[:1000], labels[:1000], max_depth=3, min_leaf=2)
    assert (tree.predict(features[1000:]) == labels[1000:]).mean() > 0.99


def test_extracts_articles_from_unseen_layouts(spark):
    layouts = [
        "<body class='has-sidebar'><header><h1>{short}</h1>{links}</header><div id='cookieBar'>{long}</div><article>"
        "<header><h1>{title}</h1></header>{body}<aside>{long}</aside></article>"
        "<div class='comments'><article><p>{long}</article></div><footer>{long}",
        "<div role='navigation'>{links}</div><div class='layout with-sidebar'><div class='post-body'><h2>{title}</h2>"
        "{body}<div class='ad-slot'>{long}</div></div><div class='side-bar widget'>{long}</div></div><p>{short}</p>",
        "<div class='x1'>{links}</div><div class='x2'><h1>{title}</h1>{body}</div><div class='x3'>{links}</div>"
        "<div class='x4'>{short}</div>",
        "<form><nav>{links}</nav><main><h1>{title}</h1>{body}<form>{long}</form></main><p>{long}</p></form>",
        "<div class='y1'>{long}</div><div class='y2'>{links}</div><div class='y3'><h1>{title}</h1>{divs}</div>"
        "<div class='y4'><p>{long}</p><p>{short}</p></div>",
    ]
    pages, expected = [], []
    for seed in range(40):
        title, paragraphs = generate_text(seed, 2 + seed % 9), [
            generate_text(seed + n, n) for n in (45, 2 + seed % 5, 90, 12)
        ]
        body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
        divs = "".join(f"<div class='y'>{paragraph}</div>" for paragraph in paragraphs)
        parts = {
            "title": title,
            "body": body,
            "links": LINKS,
            "short": generate_text(-1, 5),
            "long": generate_text(-2, 10 + seed),
        }
        pages.append(layouts[seed % len(layouts)].format(divs=divs, **parts))
        expected.append(" ".join([title, *paragraphs]))
    assert extract_texts(spark, pages) == expected


MISLEADING_LAYOUTS = {
    "page in a form": "<form><div id=header>{links}</div><div id=content>{title}{body}</div><div id=footer>{short}",
    "wrapper named for a sidebar": "<div class=content-sidebar-wrap><article>{title}{body}</article><aside>{medium}",
    "article named for its comments": "<nav>{links}</nav><article class='post comments-open'>{title}{body}</article>",
    "menu never closed": "<nav>{links}<article>{title}{body}</article><footer>{short}</footer>",
    "camel case": "<div class=postBody>{title}{body}<p class=adSlot>{medium}</div><div class=commentList><p>{long}",
    "teasers as articles": "<main>{title}{body}</main><article><h3><a href=/>{short}</a></h3><p>{medium}</article>",
    "comments as articles": "<article>{title}{body}</article><section><h2>{short}</h2><article><p>{long}</article>",
    "comments within the article": "<article>{title}{body}<section><article><p>{long}</article></section></article>",
    "title in its own div": "<div class=post><div class=post-title>{title}</div><div class=post-body>{body}</div>",
    "title in a header": "<header>{short}</header><main><header>{title}</header><div>{body}</div></main>",
    "title above a share bar": "<div class=entry-header>{title}</div><p class=share>{links}<div class=entry>{body}",
    "invisible text": "<article>{title}{body}<div style='Visibility: hidden'>{medium}</div></article>",
}


def test_extracts_article_despite_misleading_markup(spark):
    for seed in range(3):
        title, paragraphs = generate_text(seed, 2 + 4 * seed), [
            generate_text(seed + n, n) for n in (45, 2 + seed, 90, 12)
        ]
        parts = {
            "title": f"<h1>{title}</h1>",
            "body": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            "links": LINKS,
        }
        parts |= {
            "short": generate_text(100, 4),
            "medium": generate_text(200, 12 + 9 * seed),
            "long": generate_text(300, 60 + 120 * seed),
        }
        actual = extract_texts(
            spark, [layout.format(**parts) for layout in MISLEADING_LAYOUTS.values()]
        )
        assert dict(zip(MISLEADING_LAYOUTS, actual)) == dict.fromkeys(
            MISLEADING_LAYOUTS, " ".join([title, *paragraphs])
        )


def test_excludes_boilerplate_when_article_is_short_or_missing(spark):
    header_and_nav = f"<div class=main-header><h1>{generate_text(1, 3)}</h1><p>{generate_text(2, 12)}</p></div><nav>{LINKS}</nav>"
    comments_and_footer = f"<div class=comments><article><p>{generate_text(3, 200)}</article></div><footer>{generate_text(4, 60)}</footer>"
    sidebar = f"<aside><h1>About</h1><p>{generate_text(5, 90)}</p></aside>"
    pages = [
        header_and_nav + comments_and_footer,
        f"{header_and_nav}<article><p>Back soon.</p></article>{sidebar}{comments_and_footer}",
    ]
    assert extract_texts(spark, pages) == ["", "Back soon."]


def test_extractor_learns_from_custom_labels(spark):
    labelled = [
        (
            f"<p>{generate_text(n, 30)}</p><h1>{generate_text(n, 3)}</h1>",
            f"<h1>{generate_text(n, 3)}</h1>",
        )
        for n in range(9)
    ]
    training_df = spark.createDataFrame(
        [*labelled, (None, None)], "html string, article_html string"
    )
    page = f"<p>{generate_text(77, 40)}</p><h1>Only this</h1>"
    assert extract_texts(spark, [page], train_extractor(training_df)) == ["Only this"]
    assert extract_texts(spark, [page], train_extractor(training_df.limit(0))) == [""]


def test_handles_edge_case_pages(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None, None),
        (None, "u", ""),
        *[(2, "u", f"<nav>{LINKS}</nav>")] * 2,
        (3, "u", "<a " * 100_000),
    ]
    expected = [(page_id, url, "", 0) for page_id, url, _ in rows] + [
        (4, "u", f"{long_text} 😀", len(long_text) + 2)
    ]
    rows.append(
        (4, "u", f"<article>{'<div><b>' * 50_000}{long_text} 😀{'</i>' * 50_000}")
    )
    result = extract_main_text(
        with_colliding_columns(spark.createDataFrame(rows, PAGES_SCHEMA)).selectExpr(
            "*", "1 AS text"
        )
    )
    assert_same_rows(result.select("page_id", "url", "text", "n_chars"), expected)
    assert_passed_through(result)
    assert "Exchange" not in physical_plan(result)


def test_empty_input_returns_no_rows(spark):
    assert extract_texts(spark, []) == []


def test_page_main_text_query_returns_article_text(spark, large_dir):
    pages = {row["page_id"]: row["html"] for row in table_records(large_dir, "pages")}
    records = collect_records(page_main_text(spark, large_dir))
    assert len(records) == len(pages)
    for row in records:
        article = re.search(
            "<article>(.*)</article>", pages[row["page_id"]], re.DOTALL
        )[1]
        assert row["text"] == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
