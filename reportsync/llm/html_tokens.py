"""Tokenize HTML into a flat list of tags and visible text runs, in linear time even for malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Token kinds other than plain tags, whose kind is the tag name in angle brackets. "Furniture" is boilerplate:
# anything the markup labels as a menu, ad, form or similar. Inside a declared article, boilerplate tags are
# INSET_TAG and other containers are DIVISION_TAG.
WORD, LINK_WORD, FURNITURE_WORD = WORD_KINDS = "word", "link word", "furniture word"
FURNITURE_TAG, INSET_TAG, DIVISION_TAG, OTHER_TAG = (
    "furniture tag",
    "inset tag",
    "division tag",
    "other tag",
)

# HTML elements grouped by their effect on text.
TEXT_BLOCK_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption caption hgroup".split()
)
LIST_BLOCK_TAGS = frozenset(
    "ul ol li dl dt dd table thead tbody tfoot tr td th".split()
)
CONTAINER_TAGS = frozenset(
    "html body main article section div header center address details summary fieldset hr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b br cite code del em font i img ins kbd mark q s small span strong sub sup time u".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog".split())
_CONTROL_TAGS = frozenset(
    "button select label template svg canvas object audio video".split()
)
_RAW_TEXT_TAGS = "script style title textarea noscript noframes iframe".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = TEXT_BLOCK_TAGS | LIST_BLOCK_TAGS | CONTAINER_TAGS | _BOILERPLATE_TAGS
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {"p": _BLOCK_TAGS, "li": {"li"}, "tr": {"tr"}}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(["dt", "dd"], {"dt", "dd"}) | dict.fromkeys(
    ["td", "th"], {"td", "th", "tr"}
)

# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset("""
    nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar masthead
    footer contentinfo copyright sidebar complementary related recommended share sharing social
    ad ads adv advert adverts advertisement advertising banner promo sponsor sponsored
    notice alert cookie cookies consent gdpr popup modal dialog newsletter subscribe signup login search
    comment comments reply replies
    """.split())

# Keywords that indicate a post, and patterns for topic classes (tag-cookies) and state classes (has-sidebar).
_POST_NAMES = frozenset("article entry hentry post".split())
_TOPIC_CLASS = re.compile("(?:tag|category|topic)[-_]")
_STATE_CLASS = re.compile(
    "(?:has|no|with|without)[-_]|.*[-_](?:open|closed|enabled|disabled|free)$"
)

_TAG = r"""(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?"""
_MARKUP = re.compile(rf"<(?:{_TAG}|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+>?)", re.DOTALL)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects int conversion of thousands of digits. Truncating to eight keeps the value outside the Unicode range.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Token(NamedTuple):
    """A tag or a run of ``count`` words. ``text`` is appended to the current block; None starts a new block."""

    kind: str
    count: int
    text: str | None
    in_article: bool


@dataclass(slots=True)
class _Element:
    name: str
    parent: _Element | None = None
    block: str = ""
    named_furniture: bool = False
    in_article: bool = False
    in_link: bool = False
    in_furniture: bool = False
    has_headline: bool = False
    words: int = 0


def tokenize_page(html: str) -> list[Token]:
    """Return the page's tokens in order. Boilerplate keeps only its outermost tags and word counts, not its text.

    An element containing the headline and most of the page's words is not treated as boilerplate, regardless of
    its name: some sites wrap the whole page in a form, or in a class such as ``has-sidebar``.
    """
    root = _Element("")
    events = list(_iter_parse_events(html, root))
    tokens = []
    for element, text, word_count in events:
        if text is not None:
            kind = (
                FURNITURE_WORD
                if element.in_furniture
                else LINK_WORD if element.in_link else WORD
            )
            tokens.append(
                Token(
                    kind,
                    word_count,
                    "" if element.in_furniture else text,
                    element.in_article,
                )
            )
            continue
        wraps_page = element.has_headline and 2 * element.words > root.words
        element.in_furniture = element.parent.in_furniture or (
            element.named_furniture and not wraps_page
        )
        if not element.parent.in_furniture:
            spacing = (
                None
                if element.name in _BLOCK_TAGS
                else " " if element.name == "br" else ""
            )
            tokens.append(Token(_tag_kind(element), 1, spacing, element.in_article))
    return tokens


def iter_text_blocks(tokens: Iterable[Token]) -> Iterator[tuple[int, int, str]]:
    """Yield ``(start, end, text)`` for each non-empty block: its token range and whitespace-normalized text."""
    start, parts = 0, []
    for index, text in enumerate([*(token.text for token in tokens), None]):
        if text is not None:
            parts.append(text)
            continue
        if words := "".join(parts).split():
            yield start, index, " ".join(words)
        start, parts = index + 1, []


def tokens_to_text(tokens: Iterable[Token]) -> str:
    """Join the text blocks in ``tokens``, separated by blank lines."""
    return "\n\n".join(text for _, _, text in iter_text_blocks(tokens))


def _tag_kind(element: _Element) -> str:
    if element.in_furniture:
        return INSET_TAG if element.parent.in_article else FURNITURE_TAG
    if (
        element.parent.in_article
        and element.name in CONTAINER_TAGS
        and element.name != "article"
    ):
        return DIVISION_TAG
    return (
        f"<{element.name}>"
        if element.name in _BLOCK_TAGS or element.name in INLINE_TAGS
        else OTHER_TAG
    )


def _iter_parse_events(
    html: str, root: _Element
) -> Iterator[tuple[_Element, str | None, int]]:
    """Yield ``(element, text, word_count)`` per text run, and ``(element, None, 0)`` per element start or end."""
    current, open_tag_counts = root, Counter()

    def close_through(name: str | None) -> Iterator[tuple[_Element, None, int]]:
        nonlocal current
        while current is not root:
            closed, current = current, current.parent
            open_tag_counts[closed.name] -= 1
            current.words += closed.words
            current.has_headline |= closed.has_headline
            yield closed, None, 0
            if closed.name == name:
                return

    for text, is_end_tag, name, attributes in _scan_markup(html):
        if not name:
            word_count = len(text.split())
            current.words += word_count
            yield current, text, word_count
        elif is_end_tag and name != "br":
            if open_tag_counts[name]:
                yield from close_through(name)
        else:
            while name in _IMPLICITLY_CLOSED_BY.get(current.block, ()):
                yield from close_through(current.block)
            element = _create_element(name, attributes, current)
            yield element, None, 0
            if name not in _VOID_TAGS and not (
                attributes.endswith("/") and name not in INLINE_TAGS
            ):
                current = element
                open_tag_counts[name] += 1
    yield from close_through(None)


def _scan_markup(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(text, is_end_tag, name, attributes)`` per decoded text run or tag, skipping comments and scripts."""
    pos = 0
    while pos < len(html):
        markup = _MARKUP.search(html, pos)
        if text := html[pos : markup.start() if markup else None]:
            yield (
                unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
                if "&" in text
                else text
            ), False, "", ""
        if not markup:
            return
        pos = markup.end()
        if name := (markup[2] or "").lower():
            if name not in _RAW_TEXT_END:
                yield "", bool(markup[1]), name, markup[3]
            elif not markup[1] and not markup[3].endswith("/"):
                pos = _RAW_TEXT_END[name].search(html, pos).end()


def _create_element(name: str, attributes: str, parent: _Element) -> _Element:
    block = name if name in _BLOCK_TAGS else parent.block
    is_plain_link = name == "a" and "class" not in attributes
    keywords, is_hidden, is_article = _parse_attributes(
        name, block, "" if is_plain_link else attributes
    )
    is_page_header = (
        "header" in {name, *keywords}
        and not parent.in_article
        and not keywords & _POST_NAMES
    )
    is_boilerplate = (
        name in _BOILERPLATE_TAGS
        or name in _CONTROL_TAGS
        or is_hidden
        or is_page_header
        or keywords & _BOILERPLATE_NAMES
    )
    return _Element(
        name,
        parent,
        block=block,
        named_furniture=bool(is_boilerplate) and name not in ("html", "body", "main"),
        in_article=parent.in_article or is_article,
        in_link=parent.in_link or name == "a",
        has_headline=name in ("h1", "main"),
    )


@lru_cache(maxsize=256)
def _parse_attributes(
    name: str, block: str, attributes: str
) -> tuple[frozenset[str], bool, bool]:
    """Return an element's class, id and role keywords, whether it is hidden, and whether it is a declared article."""
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = "hidden" in attrs or _INVISIBLE_STYLE.search(attrs.get("style", ""))
    is_article = {name, attrs.get("role")} & {"article", "main"} or attrs.get(
        "itemprop"
    ) == "articleBody"
    keywords = _NAME_PART.findall(" ".join(_get_structural_names(name, block, attrs)))
    return frozenset(map(str.lower, keywords)), bool(is_hidden), bool(is_article)


def _get_structural_names(name: str, block: str, attrs: dict[str, str]) -> list[str]:
    """Return the class, id and role values that describe an element's structure rather than its content.

    This avoids false boilerplate matches: ``comment`` in a code listing is syntax highlighting, ``related-work``
    on a heading is a slug of its text, and ``tag-cookies`` on a post is a topic.
    """
    if block == "pre":
        return []
    classes = [
        css_class
        for css_class in attrs.get("class", "").split()
        if not _STATE_CLASS.match(css_class)
    ]
    if _POST_NAMES & {name, *classes}:
        classes = [
            css_class for css_class in classes if not _TOPIC_CLASS.match(css_class)
        ]
    return [
        *classes,
        attrs.get("role", ""),
        "" if block in _HEADING_TAGS else attrs.get("id", ""),
    ]
