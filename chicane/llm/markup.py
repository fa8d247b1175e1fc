"""Tokenize HTML, including malformed markup, into block start, block end and text tokens."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import takewhile
from typing import NamedTuple

OPEN, CLOSE, TEXT = range(3)
ROOT = 0

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup li main menu nav ol p pre section summary table"
    " tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])

# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and words in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb"
    " breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookiebar"
    " cookies dialog disqus foot footer header masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo related replies reply share sharing side"
    " sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Words after a qualifier describe the element's topic or neighbours, e.g. "has-sidebar".
_QUALIFIERS = frozenset("category has no tag with without".split())

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
# Every alternative can match up to the end of input, so unclosed markup is scanned only once.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?P<hidden>script|style|title|textarea|noscript|template|iframe)(?![^\s>])"
    r"(?:[^<>]*/>|.*?(?:</(?P=hidden)\s*>|\Z))"
    rf"|(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(
    r"display\s*:\s*none|(?<!-)visibility\s*:\s*hidden", re.IGNORECASE
)
_FRAGMENT_LINK = re.compile(r"""href\s*=\s*["']?#\w""", re.IGNORECASE)
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


class TagPath(NamedTuple):
    """A DOM path within a site, stored as its parent path's id and its last element.

    ``furniture`` is true if that element is hidden or marked as boilerplate.
    """

    parent: int
    tag: str
    name: str
    furniture: bool


class Token(NamedTuple):
    """A block start, block end or run of text.

    ``role`` is the tag path id, so identical text under different paths gives distinct tokens.
    ``linked`` is the number of characters inside links.
    """

    kind: int
    role: int
    text: str = ""
    linked: int = 0


def _is_boilerplate_name(name: str) -> bool:
    words = map(str.lower, _NAME_WORD.findall(name))
    return not _BOILERPLATE_WORDS.isdisjoint(
        takewhile(lambda word: word not in _QUALIFIERS, words)
    )


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's normalized name and whether it is hidden or marked as boilerplate."""
    if not attributes:
        return "", tag in _BOILERPLATE_TAGS
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore heading ids, which are usually generated from the heading text.
    name_keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    names = " ".join(values.get(key, "") for key in name_keys)
    hidden = "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    boilerplate = (
        hidden
        or tag in _BOILERPLATE_TAGS
        or any(map(_is_boilerplate_name, names.split()))
    )
    return re.sub(r"[-_]\d+|\d{3,}", "", "".join(names.split()[:1])), boilerplate


class _PageTokenizer:
    def __init__(self, path_ids: dict[TagPath, int]):
        self.tokens: list[Token] = []
        self._roles = path_ids
        # Stack of (tag, path id) for open blocks and for inline boilerplate elements, which use
        # the path id of their enclosing block.
        self._open: list[tuple[str, int]] = [("", ROOT)]
        self._depths: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._in_link = False
        self._muted = 0

    def text(self, raw: str) -> None:
        if not self._muted:
            text = (
                unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._parts.append(text)
            self._linked += len(text) if self._in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._pop()
            self._end_text()
            tag_path = TagPath(
                self._open[-1][1], tag, *_classify_element(tag, attributes)
            )
            self._push(tag, self._roles.setdefault(tag_path, len(self._roles)))
            self.tokens.append(Token(OPEN, self._open[-1][1]))
        elif tag == "br":
            self.text(" ")
        elif tag == "hr":
            self._end_text()
        elif tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            self._in_link |= tag == "a" and self._is_link(attributes)
            if not attributes.endswith("/") and (
                self._muted or self._mutes(tag, attributes)
            ):
                self._push(tag, self._open[-1][1])
                self._muted += 1

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._depths[tag]:
            while self._pop() != tag:
                pass

    def finish(self) -> list[Token]:
        while len(self._open) > 1:
            self._pop()
        self._end_text()
        return self.tokens

    def _is_link(self, attributes: str) -> bool:
        """Return whether an anchor has an href, excluding heading permalinks (``#fragment``)."""
        is_permalink = self._open[-1][0] in HEADING_TAGS and _FRAGMENT_LINK.search(
            attributes
        )
        return "href" in attributes.lower() and not is_permalink

    def _mutes(self, tag: str, attributes: str) -> bool:
        """Return whether an inline element is boilerplate whose text should be dropped.

        Spans inside ``<pre>`` are exempt because their classes are only for syntax highlighting.
        """
        return (
            not (tag == "span" and self._depths["pre"])
            and _classify_element(tag, attributes)[1]
        )

    def _push(self, tag: str, path_id: int) -> None:
        self._open.append((tag, path_id))
        self._depths[tag] += 1

    def _pop(self) -> str:
        tag, path_id = self._open[-1]
        if tag in _BLOCK_TAGS:
            self._end_text()
            self._in_link = False
            self.tokens.append(Token(CLOSE, path_id))
        else:
            self._muted -= 1
        self._open.pop()
        self._depths[tag] -= 1
        return tag

    def _end_text(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.tokens.append(
                Token(TEXT, self._open[-1][1], text, min(self._linked, len(text)))
            )
        self._parts, self._linked = [], 0


def tokenize_pages(pages: list[str]) -> tuple[list[list[Token]], list[TagPath]]:
    """Return each page's tokens and the tag paths they reference, parents before children.

    Scripts, styles and comments are dropped, and ``<br>`` becomes a space. Character references
    are decoded, and whitespace within a block is collapsed and trimmed.
    """
    path_ids = {TagPath(ROOT, "", "", False): ROOT}
    tokens = []
    for html in pages:
        tokenizer, position = _PageTokenizer(path_ids), 0
        for match in _MARKUP.finditer(html):
            if match.start() > position:
                tokenizer.text(html[position : match.start()])
            position = match.end()
            if match["end"]:
                tokenizer.end(match["tag"].lower())
            elif match["tag"]:
                tokenizer.start(match["tag"].lower(), match["attributes"])
        tokenizer.text(html[position:])
        tokens.append(tokenizer.finish())
    return tokens, list(path_ids)
