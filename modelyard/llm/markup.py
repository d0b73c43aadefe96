"""Convert HTML to lines of text: one per text block, with empty lines at container boundaries.

Text that the markup identifies as navigation, advertising or other boilerplate is dropped.
Malformed markup is parsed in linear time.
"""

import html
import re
from collections import Counter
from collections.abc import Container, Iterator
from enum import IntEnum
from typing import NamedTuple

# HTML elements grouped by layout role.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | frozenset(
    "address blockquote br caption dd dt figcaption hr li p pre td th tr".split()
)
CONTAINERS = frozenset(
    "article body center details div dl figure header main ol section summary table ul".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form iframe menu nav noscript object select svg template".split()
)
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist comments
    complementary consent contentinfo cookie cookies copyright footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo recommended related replies reply share sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar trending""".split()
)
# Headings that start a reader comment section. Only applied after a paragraph of at least PARAGRAPH_CHARS.
COMMENT_SECTION_PATTERN = re.compile(
    r"(\d+ )?(readers?'? |user )?comments( ?\(\d+\))?:?|\d+ (comment|repl(y|ies)|responses?)|leave a (comment|reply)",
    re.IGNORECASE,
)
PARAGRAPH_CHARS = 80

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<name>[a-z][^\s/<>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
    | <[!?][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD = re.compile("[A-Za-z]+")
_CAMEL_CASE_WORD = re.compile("[A-Z]?[a-z]+")


class Zone(IntEnum):
    """The semantic part of the page containing a line, ordered from outermost to innermost."""

    PAGE = 0
    MAIN = 1
    ARTICLE = 2


class Line(NamedTuple):
    text: str = ""
    unlinked_chars: int = 0
    zone: Zone = Zone.PAGE
    # Start offset of the element that defines the zone; distinguishes articles from each other.
    zone_start: int = 0
    headline: bool = False
    # Start offset of the line's outermost container within its zone, and whether that container wraps the
    # line's own container or defines the zone. A section belongs to its parent and does not start a region.
    region: int | None = None
    enclosed: bool = False


class _Tag(NamedTuple):
    """A markup token, with the preceding text and the number of open elements it closes."""

    start: int
    text_before: str
    name: str
    attributes: str
    closes: int
    opens: bool


class _ElementContext(NamedTuple):
    """Parser state for the text inside an open element, including state inherited from its ancestors."""

    furniture: bool = False
    link: bool = False
    code: bool = False
    headline: bool = False
    zone: Zone = Zone.PAGE
    zone_start: int = 0
    region: int | None = None
    enclosed: bool = False


def strip_markup(
    page: str, gap_lines: int, wrappers: Container[int] = ()
) -> Iterator[Line]:
    """Yield the page's lines. Articles are surrounded by ``gap_lines`` empty lines and contain none.

    Forms and labelled containers whose start offset is in ``wrappers`` are not treated as boilerplate.
    """
    stack = [_ElementContext()]
    parts = []
    unlinked_chars = 0
    after_paragraph = False
    region = None
    for tag in _iter_tags(page):
        prev_context = stack[-1]
        if tag.text_before and not prev_context.furniture:
            parts.append(_decoded(tag.text_before))
            unlinked_chars += 0 if prev_context.link else len(parts[-1].strip())
        del stack[len(stack) - tag.closes :]
        if (
            tag.name in ("figure", "img")
            and after_paragraph
            and stack[-1].region is None
        ):
            # Merge two regions separated by an image.
            stack[-1] = stack[-1]._replace(region=region)
        if tag.opens:
            stack.append(_enter_element(stack[-1], tag, tag.start in wrappers))
        if not (
            tag.name in TEXT_BLOCKS
            or tag.name in CONTAINERS
            or tag.name in BOILERPLATE_TAGS
        ):
            continue
        text = " ".join("".join(parts).split())
        in_article = prev_context.zone == Zone.ARTICLE
        if (
            after_paragraph
            and tag.closes
            and tag.name in HEADINGS
            and COMMENT_SECTION_PATTERN.fullmatch(text)
        ):
            stack[-1] = stack[-1]._replace(furniture=True)
        elif text:
            length = (
                0
                if 2 * unlinked_chars < len(text) and not in_article
                else unlinked_chars
            )
            after_paragraph = after_paragraph or length >= PARAGRAPH_CHARS
            region = prev_context.region
            yield Line(
                text,
                length,
                prev_context.zone,
                prev_context.zone_start,
                prev_context.headline,
                region,
                prev_context.enclosed,
            )
        parts = []
        unlinked_chars = 0
        after_paragraph = after_paragraph and tag.name != "h1"
        if stack[-1].zone != prev_context.zone:
            yield from [Line()] * gap_lines
        elif tag.name in CONTAINERS and not (
            in_article or prev_context.furniture or stack[-1].furniture
        ):
            yield Line()


def find_wrappers(page: str) -> set[int]:
    """Return the start offsets of elements that contain an ``h1`` or ``main`` element and most of the page's text."""
    stack, chars_by_start, total_chars, landmark_count = [], {}, 0, 0
    for tag in _iter_tags(page):
        total_chars += len(tag.text_before.strip())
        for _ in range(tag.closes):
            start, chars_before, landmarks_before = stack.pop()
            if landmark_count > landmarks_before:
                chars_by_start[start] = total_chars - chars_before
        if tag.opens:
            stack.append((tag.start, total_chars, landmark_count))
            landmark_count += tag.name in ("h1", "main")
    return {
        start
        for start, element_chars in chars_by_start.items()
        if 2 * element_chars > total_chars
    }


def _iter_tags(page: str) -> Iterator[_Tag]:
    """Yield balanced tags: unmatched end tags close nothing, and a final synthetic tag closes all open elements."""
    stack, open_counts, cursor = [], Counter(), 0
    for match in _MARKUP.finditer(page):
        name = (match["name"] or "").lower()
        attributes = match["attributes"] or ""
        depth = len(stack)
        if match["closing"] or name in ("a", "li", "p") and stack[-1:] == [name]:
            while open_counts[name]:
                closed_name = stack.pop()
                open_counts[closed_name] -= 1
                if closed_name == name:
                    break
        opens = bool(name) and not (
            match["closing"] or name in VOID_ELEMENTS or attributes.endswith("/")
        )
        yield _Tag(
            match.start(),
            page[cursor : match.start()],
            name,
            attributes,
            depth - len(stack),
            opens,
        )
        cursor = match.end()
        if opens:
            stack.append(name)
            open_counts[name] += 1
    yield _Tag(len(page), page[cursor:], "body", "", len(stack), False)


def _enter_element(
    parent: _ElementContext, tag: _Tag, is_wrapper: bool
) -> _ElementContext:
    is_page_header = tag.name == "header" and parent.zone < Zone.ARTICLE
    is_boilerplate_tag = (
        is_page_header
        or tag.name in BOILERPLATE_TAGS
        and not (is_wrapper and tag.name == "form")
    )
    # Attributes inside code blocks are only used for syntax highlighting.
    check_attributes = bool(tag.attributes) and not (
        is_wrapper or parent.code or tag.name in ("html", "body", "main")
    )
    zone = max(
        parent.zone,
        {"article": Zone.ARTICLE, "main": Zone.MAIN}.get(tag.name, Zone.PAGE),
    )
    is_container = tag.name in CONTAINERS and tag.name not in ("body", "section")
    return _ElementContext(
        furniture=parent.furniture
        or is_boilerplate_tag
        or check_attributes
        and _has_boilerplate_attributes(tag, zone),
        link=parent.link or tag.name == "a",
        code=parent.code or tag.name in ("code", "pre"),
        headline=tag.name == "h1" or parent.headline and tag.name not in TEXT_BLOCKS,
        zone=zone,
        zone_start=tag.start if zone > parent.zone else parent.zone_start,
        region=(
            tag.start
            if zone > parent.zone or is_container and parent.region is None
            else parent.region
        ),
        enclosed=parent.enclosed
        or zone > parent.zone
        or is_container
        and parent.region is not None,
    )


def _has_boilerplate_attributes(tag: _Tag, zone: Zone) -> bool:
    attributes = {
        key.lower(): value for key, value in _ATTRIBUTE.findall(tag.attributes)
    }
    if "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).lower().replace(" ", ""):
        return True
    # Avoid false positives: heading ids repeat their text, article labels name topics, and "has-sidebar" marks a wrapper.
    keys = ("class", "role") if tag.name in HEADINGS else ("class", "id", "role")
    for label in " ".join(attributes.get(key, "") for key in keys).split():
        words = {
            word.lower()
            for word in _WORD.findall(label) + _CAMEL_CASE_WORD.findall(label)
        }
        if (
            words & {"has", "no", "with"}
            or tag.name == "article"
            and words & {"category", "tag", "topic"}
        ):
            continue
        if words & BOILERPLATE_NAMES or "header" in words and zone < Zone.ARTICLE:
            return True
    return False


def _decoded(text: str) -> str:
    # Very long numeric references can exceed Python's integer conversion limit and are not valid code points.
    return html.unescape(re.sub(r"&#\d{100,};?", "�", text)) if "&" in text else text
