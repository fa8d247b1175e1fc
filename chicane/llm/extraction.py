"""Extract article text from web pages by inferring each site's template.

Pages are grouped by host into cohorts of bounded size, and template content is removed. The
article consists of the remaining slots inside the element with the most prose across the cohort,
excluding link lists and slots that the markup identifies as boilerplate.
"""

from __future__ import annotations

from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, xxhash64

from chicane.llm.batches import text_or_empty
from chicane.llm.markup import (
    HEADING_TAGS,
    OPEN,
    ROOT,
    TEXT,
    TagPath,
    Token,
    tokenize_pages,
)
from chicane.llm.templates import Page, Template, infer_template, fill_slots
from chicane.llm.urls import url_host
from chicane.operators.skew import lookup_join
from chicane.sources.files import materialize_with_metric

_CONTAINER_TAGS = frozenset(
    ["article", "main", "section", "div", "td", "center", "form"]
)

# Headings and table header cells count as article content even inside a header element.
_TITLE_TAGS = HEADING_TAGS | {"th"}

# Weights used to locate the article: text inside an <article> element is boosted, and text that
# belongs to the template is discounted.
_DECLARED_WEIGHT, _CONSTANT_WEIGHT = 4.0, 0.05


@dataclass
class Container:
    """A candidate article element. ``prose`` scores its text, excluding nested containers."""

    role: int
    parent: Container | None
    start: int
    stop: int
    prose: float = 0.0
    blocks: int = 0

    def holds_any(self, positions: list[int]) -> bool:
        return bisect(positions, self.start) < bisect(positions, self.stop)


class SiteExtractor:
    """Extracts articles from distinct pages that share a template."""

    def __init__(
        self, pages: Sequence[Page], tag_paths: Sequence[TagPath], template: Template
    ):
        self._roles, self._template = tag_paths, template
        self._in_article = [False] * len(tag_paths)
        for path_id, path in enumerate(tag_paths):
            self._in_article[path_id] = (
                path.tag == "article" or self._in_article[path.parent]
            )
        self._furniture = self._find_furniture(pages)
        self._prose = Counter()
        self._link_excess = Counter()
        self._counts = defaultdict(set)
        for page in pages:
            scores_by_path = defaultdict(list)
            for container in self._containers(page):
                scores_by_path[container.role].append(container.prose)
            for path_id, scores in scores_by_path.items():
                self._prose[path_id] += max(scores)
                self._counts[path_id].add(len(scores))
            for position, slot in fill_slots(page, template):
                token = page[position]
                self._link_excess[slot, token.role] += 2 * token.linked - len(
                    token.text
                )

    def _find_furniture(self, pages: Sequence[Page]) -> list[bool]:
        """Flag the tag paths inside boilerplate markup, exempting wrappers of the whole article."""
        char_counts = [0] * len(self._roles)
        for page in pages:
            for token in page:
                char_counts[token.role] += len(token.text) - token.linked
        has_main_content = [path.tag in ("h1", "main") for path in self._roles]
        for path_id in range(len(self._roles) - 1, ROOT, -1):
            char_counts[self._roles[path_id].parent] += char_counts[path_id]
            has_main_content[self._roles[path_id].parent] |= has_main_content[path_id]
        is_boilerplate = [False] * len(self._roles)
        for path_id, path in enumerate(self._roles):
            parent = self._roles[path.parent]
            in_header = "header" in parent.tag + parent.name.lower()
            if path.tag in _TITLE_TAGS and in_header and self._in_article[path_id]:
                is_boilerplate[path_id] = is_boilerplate[parent.parent]
            else:
                has_most_text = 2 * char_counts[path_id] > char_counts[ROOT]
                is_wrapper = (
                    has_most_text and has_main_content[path_id] and path.tag != "header"
                )
                is_boilerplate[path_id] = (
                    is_boilerplate[path.parent] or path.furniture and not is_wrapper
                )
        return is_boilerplate

    def _containers(self, page: Page) -> list[Container]:
        """Return a root container for the page, followed by its containers in document order."""
        containers = [current := Container(ROOT, None, 0, len(page))]
        for position, token in enumerate(page):
            if token.kind == TEXT:
                if not self._furniture[token.role]:
                    weight = _DECLARED_WEIGHT if self._in_article[token.role] else 1
                    weight *= _CONSTANT_WEIGHT if token in self._template else 1
                    current.prose += weight * (len(token.text) - token.linked)
                    current.blocks += 1
            elif self._roles[token.role].tag in _CONTAINER_TAGS:
                if token.kind == OPEN:
                    containers.append(
                        current := Container(token.role, current, position, len(page))
                    )
                else:
                    current.stop, current = position, current.parent
        return containers

    def _is_part_of_more(self, container: Container, headlines: list[int]) -> bool:
        """Return whether the container is only part of the article, such as a section or paragraph.

        Layout columns also repeat, but the template contains a fixed number of them.
        """
        tag = self._roles[container.role].tag
        counts = self._counts[container.role]
        if self._in_article[container.role]:
            return tag != "article"
        if counts == {1} or tag == "section":
            return counts != {1}
        is_fixed_layout = (
            len(counts) == 1 and Token(OPEN, container.role) in self._template
        )
        lacks_headline = bool(headlines) and not container.holds_any(headlines)
        return not is_fixed_layout and (container.blocks <= 1 or lacks_headline)

    def _region(self, page: Page) -> range:
        """Return the token range of the article element, extended back to include its headline."""
        headlines = [
            position
            for position, token in enumerate(page)
            if token.kind == TEXT and self._roles[token.role].tag == "h1"
            if not (self._furniture[token.role] or token in self._template)
        ]

        def score_container(container: Container) -> tuple[float, bool, float]:
            has_headline = container.blocks > 1 and container.holds_any(headlines)
            return self._prose[container.role], has_headline, container.prose

        main = max(self._containers(page), key=score_container)
        while self._is_part_of_more(main, headlines):
            main = main.parent
        candidate_headlines = headlines[: bisect(headlines, main.stop)]
        if candidate_headlines and not self._in_article[main.role]:
            return range(min(candidate_headlines[-1], main.start), main.stop)
        return range(main.start, main.stop)

    def _is_headline(self, path_id: int, first: bool) -> bool:
        """Return true for any ``h1``, or another heading that is an article's ``first`` text."""
        tag = self._roles[path_id].tag
        return (
            tag == "h1" or first and tag in HEADING_TAGS and self._in_article[path_id]
        )

    def _blocks(self, page: Page) -> list[tuple[str, bool]]:
        """Return ``(text, in_slot)`` for each prose block in the page's article region."""
        slots = dict(fill_slots(page, self._template))
        blocks = []
        for position in self._region(page):
            token = page[position]
            if token.kind == TEXT and not self._furniture[token.role]:
                in_slot = position in slots
                token_link_excess = 2 * token.linked - len(token.text)
                link_excess = (
                    self._link_excess[slots[position], token.role]
                    if in_slot
                    else token_link_excess
                )
                if link_excess <= 0 or self._is_headline(token.role, first=not blocks):
                    blocks.append((token.text, in_slot))
        return blocks

    def articles(self, pages: Sequence[Page]) -> list[str]:
        """Return the article text of each page.

        If most of the article text is shared, the pages are treated as near-duplicates and the
        shared text is kept.
        """
        page_blocks = list(map(self._blocks, pages))
        keep_shared = (
            sum(
                len(text) * (-1 if in_slot else 1)
                for blocks in page_blocks
                for text, in_slot in blocks
            )
            > 0
        )
        return [
            "\n\n".join(text for text, in_slot in blocks if in_slot or keep_shared)
            for blocks in page_blocks
        ]


def extract_site_articles(
    htmls: list[str], min_pages: int = 4, min_share: float = 0.1
) -> list[str]:
    """Extract the article from each page of one site. Page order and duplicates have no effect."""
    distinct_htmls = sorted(set(htmls))
    tokens, tag_paths = tokenize_pages(distinct_htmls)
    pages = list(dict.fromkeys(map(tuple, tokens)))
    extractor = SiteExtractor(
        pages, tag_paths, infer_template(pages, min_pages, min_share)
    )
    articles = dict(zip(distinct_htmls, extractor.articles(tokens)))
    return [articles[html] for html in htmls]


def extract_articles(
    pages: DataFrame,
    min_pages: int = 4,
    min_share: float = 0.1,
    cohort_pages: int = 200,
    cohort_bytes: int = 8 << 20,
) -> DataFrame:
    """Extract each row's article from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    The text is the article's blocks in document order, separated by blank lines. Large hosts are
    hash-partitioned into cohorts of roughly ``cohort_pages`` pages and ``cohort_bytes`` bytes at
    most, and every page contributes to its cohort's template. A token is part of the template only
    if it appears on at least ``min_pages`` distinct pages and at least ``min_share`` of them, so a
    host with fewer pages has an empty template.

    Null or empty HTML produces empty text, and long or malformed HTML is parsed in full. Pages
    without a host are treated as one site. Among elements with equal prose scores, the one that
    ends first is chosen. Duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output.
    """

    def extract_cohort(cohort: pa.Table) -> pa.Table:
        texts = extract_site_articles(cohort["html"].to_pylist(), min_pages, min_share)
        articles = pa.array(texts, pa.string())
        return cohort.select(["page_id", "url"]).append_column("text", [articles])

    pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        text_or_empty("html").alias("html"),
        xxhash64(url_host(text_or_empty("url"))).alias("site"),
    )
    n_cohorts_sql = (
        f"greatest(count(*) / {cohort_pages}, sum(octet_length(html)) / {cohort_bytes})"
    )
    large_sites = (
        pages.groupBy("site")
        .agg(expr(f"ceil({n_cohorts_sql}) AS cohorts"))
        .filter("cohorts > 1")
    )
    return (
        lookup_join(
            pages,
            materialize_with_metric(large_sites),
            ["site"],
            ["page_id", "html"],
            "left",
        )
        .withColumn(
            "cohort", expr("pmod(xxhash64(page_id, html), coalesce(cohorts, 1))")
        )
        .drop("cohorts")
        .groupBy("site", "cohort")
        .applyInArrow(extract_cohort, "page_id long, url string, text string")
        .withColumn("n_chars", length("text").cast("long"))
    )
