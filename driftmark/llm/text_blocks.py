"""Split a web page into text blocks and compute shallow features that distinguish article content from boilerplate.

The features follow Kohlschütter et al. ("Boilerplate Detection using Shallow Text Features", 2010): word counts and
link densities of a block and its neighbours. A few more are derived from the enclosing tags and their attributes.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "in_furniture",
    "in_article",
    "page_has_article",
    "container_share",
    "container_has_title",
)

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Container elements, which define a region of the page, and the other elements that start a new text block.
_CONTAINER_TAGS = frozenset(
    "article aside body dialog div footer form header main menu nav section td".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | frozenset(
        "address blockquote button caption center dd details dl dt fieldset figcaption figure hgroup hr html legend li ol "
        "p pre select summary table tbody tfoot th thead tr ul".split()
    )
)
# Elements with no end tag, elements implicitly closed by the next of the same type, and elements with no visible text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = frozenset("a dd dt li p td th tr".split())
_NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
# Tags, and keywords in a class, id or role, that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe "
    "widget".split()
)
_POST_WORDS = frozenset("article entry post story".split())
_ARTICLE_WORDS = _POST_WORDS | {"content", "main"}
# A title accompanied by at least this many non-link words is an article headline, not a site name with a tagline.
_PROSE_WORD_THRESHOLD = 40

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """The text between two block-level tags."""

    text: str
    words: int
    link_words: int
    place: _ElementContext


class _ElementContext(NamedTuple):
    """An open element and the state it inherits from its ancestors.

    `article` is 2 inside an `<article>` and 1 inside a likely article container. `kin` is a grouping key shared by
    divs with the same class in the same container. `furniture` identifies the innermost boilerplate element, and is 0
    if there is none.
    """

    tag: str = ""
    container: int = 0
    kin: tuple[int, str] | None = None
    article: int = 0
    furniture: int = 0
    heading: str = ""
    link: bool = False
    unseen: bool = False


def extract_text_blocks(page: str) -> list[Block]:
    """Extract visible text blocks from possibly malformed HTML, decoding entities and collapsing whitespace."""
    blocks = []
    text_runs = []
    link_words = 0
    block_context = None
    for text, context in _iter_text_runs(page):
        if text is not None:
            text_runs.append(text)
            link_words += len(text.split()) if context.link else 0
            block_context = block_context or (None if text.isspace() else context)
            continue
        if words := "".join(text_runs).split():
            blocks.append(
                Block(
                    " ".join(words),
                    len(words),
                    min(link_words, len(words)),
                    block_context,
                )
            )
        text_runs, link_words, block_context = [], 0, None
    return _unmark_page_wrappers(blocks)


def compute_block_features(blocks: list[Block]) -> np.ndarray:
    """Return one row of `FEATURES` for each block of a page.

    `container_share` is the non-link word count of the block's container relative to that of the page's longest
    article, or of its longest container if there is no article. It is zero for boilerplate blocks and for containers
    whose markup ranks them below the main content.
    """
    containers = _assign_containers(blocks)
    non_link_words = Counter()
    article_levels = Counter()
    titled_containers = set()
    for (_, words, link_words, context), container in zip(blocks, containers):
        if not context.furniture:
            non_link_words[container] += words - link_words
            article_levels[container] = max(article_levels[container], context.article)
            if context.heading == "h1":
                titled_containers.add(container)
    for container in _find_main_containers(
        article_levels, non_link_words, titled_containers
    ):
        article_levels[container] = 3
    max_level, main_words = max(
        [
            (0, 1),
            *(
                (level, non_link_words[container] or 1)
                for container, level in article_levels.items()
            ),
        ]
    )
    shallow_features = [
        (0, 0.0),
        *((block.words, block.link_words / block.words) for block in blocks),
        (0, 0.0),
    ]
    rows = [
        (
            *current,
            *previous,
            *following,
            bool(context.heading),
            bool(context.furniture),
            0 < max_level == article_levels[container],
            max_level > 0,
            (
                0
                if context.furniture or article_levels[container] < max_level
                else min(non_link_words[container] / main_words, 1)
            ),
            container in titled_containers,
        )
        for (*_, context), container, previous, current, following in zip(
            blocks,
            containers,
            shallow_features,
            shallow_features[1:],
            shallow_features[2:],
        )
    ]
    return np.array(rows, float).reshape(-1, len(FEATURES))


def _unmark_page_wrappers(blocks: list[Block]) -> list[Block]:
    """Clear the boilerplate flag of an element that wraps the whole page, such as a form or a "content-sidebar" div."""
    non_link_words = Counter()
    for _, words, link_words, context in blocks:
        if not context.furniture and (context.article or context.heading == "h1"):
            return blocks
        non_link_words[context.furniture] += words - link_words
    titles = [block.place for block in blocks if block.place.heading == "h1"]
    candidates = [
        title.furniture
        for title in titles
        if title.article or non_link_words[title.furniture] >= _PROSE_WORD_THRESHOLD
    ]
    wrapper = max([0, *candidates], key=non_link_words.__getitem__)
    return [
        (
            block._replace(place=block.place._replace(furniture=0))
            if block.place.furniture == wrapper
            else block
        )
        for block in blocks
    ]


def _assign_containers(blocks: list[Block]) -> list[int]:
    """Return the container id of each block.

    Sibling divs with the same class and a single block each are treated as paragraphs of their parent container.
    A title that is alone in its container is assigned to the container of the text that follows it.
    """
    contexts = [block.place for block in blocks]
    block_counts = Counter(context.container for context in contexts)
    sibling_keys = [
        context.kin if block_counts[context.container] == 1 else None
        for context in contexts
    ]
    sibling_counts = Counter(sibling_keys)
    containers = [
        key[0] if key and sibling_counts[key] > 1 else context.container
        for key, context in zip(sibling_keys, contexts)
    ]

    content_indices = [
        index for index, context in enumerate(contexts) if not context.furniture
    ]
    content_counts = Counter(containers[index] for index in content_indices)
    for index, next_index in pairwise(content_indices):
        is_standalone_title = (
            contexts[index].heading == "h1" and content_counts[containers[index]] == 1
        )
        next_is_prose = (
            not contexts[next_index].heading
            and 2 * blocks[next_index].link_words < blocks[next_index].words
        )
        if (
            is_standalone_title
            and next_is_prose
            and (contexts[index].article or next_index == index + 1)
        ):
            containers[index] = containers[next_index]
    return containers


def _find_main_containers(
    article_levels: Counter, non_link_words: Counter, titled_containers: set[int]
) -> set[int]:
    """Return the main content containers, since teasers and comments can also be `<article>` elements.

    Prefer articles that contain a title, then titled containers more than twice as long as the longest article.
    """
    articles = {container for container, level in article_levels.items() if level == 2}
    max_article_words = max(
        (non_link_words[container] for container in articles), default=math.inf
    )
    return titled_containers & articles or {
        container
        for container in titled_containers
        if non_link_words[container] > 2 * max_article_words
    }


def _iter_text_runs(page: str) -> Iterator[tuple[str | None, _ElementContext]]:
    """Yield each visible text run with the context of its enclosing element. A text of None marks a block boundary."""
    stack = [_ElementContext()]
    open_tag_counts = Counter()
    position = 0

    def close_element(tag: str) -> None:
        while open_tag_counts[tag]:
            open_tag_counts[(closed := stack.pop()).tag] -= 1
            if closed.tag == tag:
                return

    for markup in _MARKUP.finditer(page):
        if markup.start() > position and not stack[-1].unseen:
            yield _unescape_html(page[position : markup.start()]), stack[-1]
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in _BLOCK_TAGS or tag == "br":
            yield (" " if tag == "br" else None), stack[-1]
        if markup["end"]:
            close_element(tag)
        elif tag:
            if tag in _BLOCK_TAGS and tag not in ("button", "select"):
                close_element("p")
            if tag in _IMPLIED_END_TAGS and stack[-1].tag == tag:
                close_element(tag)
            if tag not in _VOID_TAGS and not (
                tag in _NON_TEXT_TAGS and markup["attributes"].endswith("/")
            ):
                stack.append(
                    _open_element(stack[-1], tag, markup["attributes"], position)
                )
                open_tag_counts[tag] += 1
    if position < len(page) and not stack[-1].unseen:
        yield _unescape_html(page[position:]), stack[-1]
    yield None, stack[-1]


def _open_element(
    parent: _ElementContext, tag: str, attribute_text: str, position: int
) -> _ElementContext:
    attributes = {
        name.lower(): value for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    # Ignore page- and post-level classes and those like "has-sidebar": they describe contents, not the element's role.
    names = (
        ""
        if tag in ("html", "body", "main")
        else " ".join(attributes.get(x, "") for x in ("class", "id", "role"))
    )
    names = _CAMEL_CASE_BOUNDARY.sub("-", names).lower() if attributes else ""
    keywords = (
        set(
            re.findall(
                "[a-z]+", re.sub(r"\b(?:has|with|no|tag|category)-\S*", "", names)
            )
        )
        if names
        else set()
    )
    boilerplate_hints = (
        (keywords & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
        if tag in _BLOCK_TAGS
        else set()
    )
    # An article's header contains its title, so it is not boilerplate.
    if parent.article == 2 or parent.tag == "main" or keywords & _POST_WORDS:
        boilerplate_hints -= {"header"}
    is_article_container = tag == "main" or (
        tag in _CONTAINER_TAGS
        and not boilerplate_hints
        and not keywords.isdisjoint(_ARTICLE_WORDS)
    )
    is_nested = parent.tag not in ("", "body")
    # Everything in an article shares its container, except nested articles. Nested sections also share their parent's.
    inherits_container = (parent.article == 2 and tag != "article") or (
        tag == "section" and is_nested
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    return _ElementContext(
        tag,
        container=(
            position
            if tag in _CONTAINER_TAGS and not inherits_container
            else parent.container
        ),
        kin=(parent.container, names.strip()) if tag == "div" and is_nested else None,
        article=max(
            parent.article, 2 if tag == "article" else int(is_article_container)
        ),
        furniture=(
            position if boilerplate_hints else 0 if tag == "main" else parent.furniture
        ),
        heading=(
            tag
            if tag in _HEADING_TAGS
            else "" if tag in _BLOCK_TAGS else parent.heading
        ),
        link=parent.link or (tag == "a" and "href" in attributes),
        unseen=parent.unseen or is_hidden or tag in _NON_TEXT_TAGS,
    )


def _unescape_html(text: str) -> str:
    """Decode HTML character references, truncating decimal ones to eight digits.

    Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
    """
    return html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
