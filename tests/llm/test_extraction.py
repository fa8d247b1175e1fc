"""Tests for template inference and article extraction, using synthetic sites and pages."""

from __future__ import annotations

import html
import re

import pyarrow as pa
import pytest

from chicane.llm import queries
from chicane.llm.extraction import extract_articles, extract_site_articles
from chicane.llm.markup import tokenize_pages
from chicane.llm.templates import infer_template
from tests.builders import collect_sorted
from tests.llm.samples import prose, read_rows, table

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def make_article(n):
    return [prose(n, 5), *(prose(100 * n + k, 25) for k in range(1, 3 + n % 3))]


def make_page_without_markup_hints(n):
    """Build a page whose article can only be identified by comparing pages from the same site."""
    title, *paragraphs = make_article(n)
    teasers = "".join(f"<li><a href='/{k}'>{prose(n + k, 6)}</a>" for k in range(3))
    comments = "".join(
        f"<div class=q><p>{prose(-9 * n - k, 20)}</p></div>" for k in range(n % 5)
    )
    return (
        f"<div class=a><p>The Daily Example</p><p>Issue {n}</p></div><div class=b><div class=c>"
        f"<h1>{title}</h1><div class=d>{''.join(f'<p>{p}' for p in paragraphs)}"
        "<div class=e>Tell a friend about this story.</div></div></div>"
        f"<div class=f>{comments}</div><div class=g><p>{prose(0, 26)}</p><ul>{teasers}</ul></div>"
        "</div><div class=h>Made for a test</div>"
    )


def template_texts(pages):
    template = infer_template(tokenize_pages(pages)[0], min_pages=3, min_share=0.1)
    return {token.text for token in template} - {""}


def test_extracts_articles_from_stored_pages(spark, medium_dir):
    expected = []
    for page in read_rows(medium_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted(queries.page_articles(spark, medium_dir)) == sorted(expected)


def test_template_identifies_articles_without_markup_hints():
    pages = [make_page_without_markup_hints(n) for n in range(1, 13)]
    assert extract_site_articles(pages) == [
        "\n\n".join(make_article(n)) for n in range(1, 13)
    ]
    assert "Tell a friend" in extract_site_articles(pages[:1])[0]


@pytest.mark.parametrize("n_pages", [1, 9])
@pytest.mark.parametrize(
    "layout, paragraph",
    [
        ("<table><tr><td>{side}<td><h1>{title}</h1>{body}<td>{side}</table>", "<p>{}"),
        (
            "<div>{side}</div><div><h1>{title}</h1>{body}</div><div><p>{side}</div>",
            "<p>{}",
        ),
        (
            "<div class=x><h1>{title}</h1>{body}</div><div class=y>{side}</div>",
            "<div>{}</div>",
        ),
        (
            "<main><h1>{title}</h1>{body}</main><div>{side}</div>",
            "<section><p>{}</section>",
        ),
    ],
)
def test_distinguishes_sidebars_from_article_sections(layout, paragraph, n_pages):
    articles = [make_article(n) for n in range(1, n_pages + 1)]
    pages = [
        layout.format(
            title=title, body="".join(map(paragraph.format, body)), side=prose(-n, 12)
        )
        for n, (title, *body) in enumerate(articles, start=50)
    ]
    assert extract_site_articles(pages) == list(map("\n\n".join, articles))


def test_equivalence_class_requires_consistent_order_and_markup():
    def make_page(n, *parts):
        return "".join(parts) + "".join(f"<p>{prose(n + k, 4)}</p>" for k in range(n))

    top = "<div class=a>Top</div>"
    bottom = "<div class=b>Bottom</div>"
    swapped_pages = [
        make_page(n, *([top, bottom] if n % 2 else [bottom, top])) for n in range(6)
    ]
    assert template_texts(swapped_pages) == {"Top", "Bottom"}
    shuffled_pages = [
        make_page(n, "<div>x<hr>y</div>" if n % 2 else "<div>y<hr>x</div>")
        for n in range(6)
    ]
    assert template_texts(shuffled_pages) == set()
    pages_with_quote = [
        make_page(n, top, "<p>Often quoted</p>" * (n > 1)) for n in range(6)
    ]
    assert template_texts(pages_with_quote) == {"Top"}


def test_duplicate_articles_are_not_treated_as_template():
    pages = [
        f"<div class=ad>{n}</div><article><p>{prose(1, 20)}</p></article>"
        for n in range(8)
    ]
    assert extract_site_articles(pages * 2) == [prose(1, 20)] * 16


@pytest.mark.parametrize(
    "page, text",
    [
        ("plain &amp; simple&#33; a < b", "plain & simple! a < b"),
        ("<p>a<b>b</B>\n c<br>d<P title='>'>&lt;p&gt;<!-- <p>x -->", "ab c d\n\n<p>"),
        (
            "<title>t</title><script>'</p><p>x'</script><style>p{}</style><p>a<script>x",
            "a",
        ),
        ("<p>a<button>b<i>c</i></button><span hidden><span>d</span>e</span>f", "af"),
        ("<article><header><h1>a</h1>by b</header>c<form>d</form><footer>e", "a\n\nc"),
        (
            "<article><p>a</p><div id=comments><article>a longer remark</article></div>",
            "a",
        ),
        (
            "<form><div class='has-sidebar'><h1>a</h1><p>b c</p></div></form>",
            "a\n\nb c",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></div>",
            "a\n\nb\n\nc\n\nd",
        ),
        ("<div>" * 5000 + "deep &#" + "9" * 5000 + ";<a " * 5000, "deep \ufffd"),
    ],
    ids=lambda value: repr(value[:20]),
)
def test_handles_malformed_and_edge_case_markup(page, text):
    assert extract_site_articles([page]) == [text]


@pytest.mark.parametrize("n_pages", [1, 9])
@pytest.mark.parametrize(
    "layout",
    [
        "<article class='post category-social tag-ads'><h2>{}</h2><p>{}<p>{}</article>",
        "<div class=content-with-sidebar><h2>{}</h2><p>{}<p>{}</div><div class=side-with-ads>x",
        "<article><h2><a href=/permalink>{}</a></h2><p>{}<p>{}<h3><a href=/next>x</a></h3>",
        "<article><h1>{}</h1><h2><a href='#part'>{}</a></h2><p>{}<ul><li><a href='#part'>x</a>",
        "<article><h1>{}</h1><table><tr class=header><th>{}<tr><td>{}</table>",
        "<article><h1>{}</h1><p>{}<pre><button>x</button><span class=comment>{}</span></pre>",
    ],
    ids=["topics", "wrapper", "permalink", "anchor", "table head", "listing"],
)
def test_keeps_content_that_resembles_boilerplate(layout, n_pages):
    articles = [make_article(n)[:3] for n in range(1, n_pages + 1)]
    pages = [layout.format(*blocks) for blocks in articles]
    assert extract_site_articles(pages) == list(map("\n\n".join, articles))


@pytest.mark.parametrize(
    "extra",
    [
        "<video><source src=a><p>x</p></video><audio>x</audio><object>x</object><canvas>x</canvas>",
        "<svg><svg><path d='M0 0'/></svg><text>x</text></svg><svg/>",
        "<p style='DISPLAY: NONE'>x</p><p style='color:red; visibility : hidden'>x</p>",
        "<ins class=adsbygoogle>x</ins><p class=cookiebar>x<ol class=commentlist><li>x</ol>",
    ],
    ids=["fallbacks", "drawings", "styles", "compound names"],
)
def test_removes_boilerplate_inside_article(extra):
    assert extract_site_articles([f"<article><h1>a</h1><p>b</p>{extra}<p>c</p>"]) == [
        "a\n\nb\n\nc"
    ]


def test_splits_large_host_and_preserves_edge_case_rows(spark):
    long_text = prose(2, 200_000).replace("\n", " ")
    site_rows = [
        (n, f"https://a.example/{n}", make_page_without_markup_hints(n))
        for n in range(1, 121)
    ]
    edge_cases = [
        (None, None, None),
        (None, None, None),
        (200, "nowhere", ""),
        (201, None, f"<p>{long_text}"),
    ]
    articles_df = extract_articles(
        table(spark, site_rows + edge_cases, PAGE_SCHEMA), cohort_pages=30
    )
    expected = [(n, "\n\n".join(make_article(n))) for n in range(1, 121)]
    expected += [(200, ""), (201, long_text), (None, ""), (None, "")]
    assert collect_sorted(articles_df, "page_id", "text") == expected
    assert extract_articles(table(spark, [], PAGE_SCHEMA)).count() == 0
