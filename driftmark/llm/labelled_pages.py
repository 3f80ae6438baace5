"""A small synthetic dataset of labelled pages for training the default extractor.

Each article template is combined with each common page layout, from fully semantic markup to plain tables. `[3-9]` is
a placeholder for three to nine filler words, resampled for each page so the model does not overfit to exact lengths.
"""

from __future__ import annotations

import random
import re
from itertools import product

_NUM_VARIANTS = 4
_AD_PLACEHOLDER = "<!-- advert -->"

_ARTICLE_TEMPLATES = (
    # A report, a recipe, a brief, an essay in sections, a dialogue, a post made of divs, and a letter with an advert.
    """<h1>[3-12]</h1><p>[20-80]</p><p>[1-6]</p><p>[1-20] <a href="/">[1-4]</a> [5-60]</p><h2>[1-5]</h2>
    <p>[8-120]</p><p>[1-15]</p>""",
    "<h1>[1-4]</h1><p>[1-9]</p><ul><li>[1-5]</li><li>[1-5]</li><li>[1-5]</li></ul><p>[40-150]</p><p>[1-5]</p>",
    "<h1>[1-12]</h1><p>[5-45]</p>",
    """<h2>[2-8]</h2><section><p>[60-200]</p><blockquote>[4-30]</blockquote><p>[30-90]</p></section>
    <section><h3>[1-4]</h3><pre>[2-12]</pre><p>[1-3] <a href="/">[1-3]</a> [1-3]</p><p>[20-90]</p></section>""",
    "<h1>[2-9]</h1><p>[1-3]</p><p>[1-40]</p><p>[1-3]</p><p>[20-70]</p><p>[1-2]</p>",
    "<h1>[2-9]</h1><div>[30-120]</div><div>[2-12]</div><div>[10-90]</div><div>[5-60]</div>",
    f"<p>[60-300]</p>{_AD_PLACEHOLDER}<p>[60-300]</p><p>[1-9]</p>",
)

_BOILERPLATE_TEMPLATES = {
    "menu": '<ul><li><a href="/">[1-1]</a></li><li><a href="/">[1-2]</a></li><li><a href="/">[1-3]</a></li></ul>',
    "trail": '<a href="/">[1-1]</a> &gt; <a href="/">[1-3]</a> &gt; <a href="/">[2-5]</a>',
    "motto": "<h1>[1-4]</h1><p>[2-7]</p>",
    "notice": "<p>[8-45]</p>",
    "advert": "[2-20]",
    "teasers": '<h3>[1-3]</h3><p><a href="/">[4-10]</a></p><p><a href="/">[4-10]</a> [1-1]</p>',
    "about": "<p>[8-35]</p>",
    "comments": "<h3>[1-3]</h3><p>[5-90]</p><p>[1-30]</p><p>[5-60]</p>",
    "form": '<form><label>[2-12]</label><input name="mail"><button>[1-2]</button></form>',
    "legal": '&copy; [2-12] <a href="/">[1-2]</a>',
}

_LAYOUT_TEMPLATES = (
    """<header>{motto}<nav>{menu}</nav></header><main><article>{article}<footer>{about}</footer></article>
    <section id="comments">{comments}</section></main><aside>{teasers}{about}</aside><footer>{legal}</footer>""",
    """<div class="cookie-notice">{notice}</div><nav>{menu}</nav><div class="ad">{advert}</div>
    <article>{article}<p class="promo">{advert}</p><div class="comments">{comments}</div>{form}</article>
    <footer>{legal}{notice}</footer>""",
    """<div>{notice}</div><div>{menu}</div><div>{advert}</div><article>{article}<div>{menu}</div></article>
    <div>{comments}</div><div>{about}{teasers}</div><div>{legal}</div>""",
    """<div id="header">{motto}</div><div class="menu">{menu}</div><div>{trail}</div>
    <div id="content">{article}<div class="related">{teasers}</div></div>{form}
    <div class="sidebar">{about}{advert}</div><div>{comments}</div><div id="footer">{legal}</div>""",
    "<div>{motto}</div><main><div>{trail}</div>{article}<aside>{advert}</aside></main><div>{notice}</div>",
    """<nav>{menu}</nav><div class="banner">{notice}</div><div>{article}<p class="sponsor">{advert}</p></div>
    <div class="comment-list">{comments}</div><div>{teasers}</div><footer>{legal}</footer>""",
    "<div>{motto}</div><div>{menu}</div><div>{trail}</div><div>{article}</div><div>{teasers}</div><div>{legal}</div>",
    "<div>{notice}</div><div>{menu}</div><div>{article}</div><div>{comments}</div><div>{about}</div><div>{legal}</div>",
    """<div><div>{menu}</div><div>{notice}</div><div>{article}</div><div>{about}{teasers}</div></div>
    <div><div>{about}</div><div>{comments}</div></div><div>{legal}</div>""",
    "<table><tr><td>{menu}</td><td>{article}</td><td>{advert}</td></tr><tr><td>{legal}</td></tr></table>",
    "<nav>{menu}</nav><div>{advert}</div><article>{article}</article>",
    "{article}",
    # Without structural markup, only neighbouring blocks distinguish a short article line from one between menus.
    "{menu}<p>{advert}</p>{menu}{article}{menu}{teasers}<p>{legal}</p>",
    "<p>{trail}</p>{article}<p>{trail}</p><p>{advert}</p>{menu}<p>{legal}</p>",
)


def generate_labelled_pages() -> list[tuple[str, str]]:
    """Generate a deterministic list of (page HTML, article HTML) pairs."""
    rng, pages = random.Random(0), []

    def generate_filler(bounds: re.Match) -> str:
        return " ".join(
            f"w{rng.getrandbits(32)}"
            for _ in range(rng.randint(int(bounds[1]), int(bounds[2])))
        )

    def fill_template(template: str) -> str:
        return re.sub(r"\[(\d+)-(\d+)\]", generate_filler, template)

    for layout, article_template, _ in product(
        _LAYOUT_TEMPLATES, _ARTICLE_TEMPLATES, range(_NUM_VARIANTS)
    ):
        article = fill_template(article_template)
        page = layout.format(
            article=article.replace(_AD_PLACEHOLDER, '<div class="ad">[2-30]</div>'),
            **_BOILERPLATE_TEMPLATES,
        )
        pages.append((fill_template(page), article))
    return pages
