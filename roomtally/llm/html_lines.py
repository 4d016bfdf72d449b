"""Extract text lines from an HTML page, dropping boilerplate identified by its markup."""

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from typing import NamedTuple

# Every alternative matches to the end of the page if left unclosed, which keeps the scan linear.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea|iframe|noembed|noframes)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Python rejects integers with thousands of digits; nine digits already exceed the Unicode range.
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,9})[0-9]*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# HTML tags grouped by how they affect text extraction.
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_PROSE_TAGS = _word_set(
    "p h1 h2 h3 h4 h5 h6 li dt dd td th caption figcaption blockquote pre"
)
_BLOCK_TAGS = _PROSE_TAGS | _word_set(
    """address article aside body br center details dialog div dl fieldset figure footer form
    header hr html main menu nav ol section summary table tbody tfoot thead tr ul"""
)
_BOILERPLATE_TAGS = _word_set(
    """aside audio button canvas dialog footer form menu nav noscript object select svg template
    video"""
)
# The open elements that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# ARIA roles and class/id tokens that mark an element as boilerplate.
_BOILERPLATE_ROLES = _word_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
_BOILERPLATE_NAMES = _word_set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sharing sidebar social sponsor sponsored
    subscribe toolbar widget"""
)
# A name such as has-sidebar or tag-social describes the content, not the element.
_MODIFIER_WORDS = _word_set("category has no tag with without")


class LineRole(IntEnum):
    """The role of a non-boilerplate text block, inferred from the page's markup."""

    AROUND = 0  # Outside the page's <article> or <main>.
    UNMARKED = 1
    PROSE = 2  # A paragraph, heading or similar element inside an <article>.


class Line(NamedTuple):
    """A block of text."""

    text: str
    role: LineRole


class _Element(NamedTuple):
    tag: str = ""
    block: str = ""
    is_furniture: bool = False
    in_main: bool = False
    in_article: bool = False
    in_link: bool = False


def _is_marked_boilerplate(attributes: dict[str, str], in_content: bool) -> bool:
    if "hidden" in attributes or attributes.get("role") in _BOILERPLATE_ROLES:
        return True
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)}
        has_boilerplate_name = tokens & _BOILERPLATE_NAMES or (
            "header" in tokens and not in_content
        )
        if has_boilerplate_name and not tokens & _MODIFIER_WORDS:
            return True
    return bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))


def _create_child_element(parent: _Element, tag: str, raw_attributes: str) -> _Element:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    is_main = tag == "main" or attributes.get("role") == "main"
    in_content = parent.in_main or parent.in_article
    if parent.in_article and tag in _PROSE_TAGS:
        # A heading's id is usually a slug of its text, so it is not a boilerplate signal.
        attributes.pop("id", None)
    is_boilerplate = (
        parent.is_furniture
        or tag in _BOILERPLATE_TAGS
        or (tag == "header" and not in_content)
        or (bool(attributes) and _is_marked_boilerplate(attributes, in_content))
    )
    return _Element(
        tag,
        tag if tag in _BLOCK_TAGS else parent.block,
        is_boilerplate and not is_main and tag not in ("html", "body"),
        parent.in_main or is_main,
        parent.in_article
        or tag == "article"
        or attributes.get("itemprop") == "articleBody",
        parent.in_link or (tag == "a" and "href" in attributes),
    )


class _BlockParser:
    """Tracks the stack of open elements, infers missing end tags and groups text into blocks."""

    def __init__(self) -> None:
        self.blocks: list[tuple[Line, _Element]] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[tuple[str, _Element]] = []

    def text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].is_furniture:
            text = (
                unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._runs.append((text, self._open[-1]))

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            if tag != "br":
                self.end("p")
            for sibling in _IMPLIED_END_TAGS.get(tag, ()):
                if self._open[-1].block == sibling:
                    self.end(sibling)
        if tag not in _VOID_TAGS and not (tag != "a" and raw_attributes.endswith("/")):
            self._open.append(
                _create_child_element(self._open[-1], tag, raw_attributes)
            )
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            self._open_tags[self._open.pop().tag] -= 1

    def end_block(self) -> None:
        if not self._runs:
            return
        runs, self._runs = self._runs, []
        text = " ".join("".join(run for run, _ in runs).split())
        element = runs[0][1]
        is_prose = element.in_article and element.block in _PROSE_TAGS
        # Treat a link-only block as a menu unless it is prose or the title.
        is_menu = (
            not (is_prose or element.block == "h1")
            and any(parent.in_link for _, parent in runs)
            and not any(
                re.search(r"\w", run) for run, parent in runs if not parent.in_link
            )
        )
        if text and not is_menu:
            self.blocks.append(
                (Line(text, LineRole.PROSE if is_prose else LineRole.UNMARKED), element)
            )


def extract_page_lines(html: str) -> list[Line]:
    """Return the text blocks in document order, with whitespace collapsed and entities decoded.

    Scripts, styles, comments, hidden elements and boilerplate are dropped. If the page has an
    ``<article>``, or failing that a ``<main>``, blocks outside it get the ``AROUND`` role.
    """
    parser, pos = _BlockParser(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        parser.text(html[pos : markup.start()])
        pos = markup.end()
        _, is_end_tag, tag, raw_attributes = markup.groups()
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), raw_attributes)
    parser.text(html[pos:])
    parser.end_block()
    in_article = [element.in_article for _, element in parser.blocks]
    in_content = (
        in_article
        if any(in_article)
        else [element.in_main for _, element in parser.blocks]
    )
    outside_role = LineRole.AROUND if any(in_content) else LineRole.UNMARKED
    return [
        line if is_content else Line(line.text, outside_role)
        for (line, _), is_content in zip(parser.blocks, in_content)
    ]
