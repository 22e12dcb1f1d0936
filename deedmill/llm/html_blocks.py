"""Parse HTML into text blocks annotated with their markup context.

The parser is as lenient as a browser, runs in linear time and accepts any input.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
TEXT_TAGS = _name_set("p li dt dd pre blockquote figcaption caption td th address")
_CONTAINER_TAGS = _name_set(
    "html body div section article main center details fieldset td th"
)
_BOILERPLATE_TAGS = _name_set("nav header footer aside form menu dialog")
_STRICT_BOILERPLATE_TAGS = _BOILERPLATE_TAGS - {"header", "form"}
_GROUPING_TAGS = _name_set("ul ol dl table tr figure summary hr")
_BLOCK_TAGS = (
    HEADING_TAGS | TEXT_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS | _GROUPING_TAGS
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_HIDDEN_TAGS = _name_set("template svg canvas object audio video select button label")
_IMPLICITLY_CLOSED_TAGS = _name_set("p li dt dd td th tr a option")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in "script style title textarea noscript iframe".split()
}
# Words in a class, id or role that indicate boilerplate. Layout words also appear on wrappers that
# only reserve space for boilerplate, e.g. "sidebar-right".
_ADVERT_WORDS = _name_set("ad ads advert adverts advertisement advertising adsbygoogle")
_LAYOUT_WORDS = _name_set(
    "nav navbar navigation menu header footer sidebar side aside widget"
)
_BOILERPLATE_WORDS = (
    _ADVERT_WORDS
    | _LAYOUT_WORDS
    | _name_set(
        """sponsor sponsored promo banner breadcrumb breadcrumbs pagination pager toolbar masthead
    topbar contentinfo copyright legal disclaimer complementary related recommended cookie cookies
    consent gdpr notice alert popup modal dialog overlay newsletter subscribe signup login search
    share sharing social byline comment comments reply replies respond disqus discussion"""
    )
)
# Words that indicate main content, and modifier classes that describe a state or topic, not a role.
_CONTENT_WORDS = _name_set("main article articlebody content post entry story")
_MODIFIER_CLASS_RE = re.compile(
    r"(?<!\S)(?:(?:has|with|no|is|tag|category)[-_]\S*|\S*[-_](?:open|closed|enabled)(?!\S))"
)

_MARKUP_RE = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
    | (?P<closes>/?)(?P<name>[a-zA-Z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integers with thousands of digits; eight digits already exceed the Unicode range.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Region:
    """An element marked up as boilerplate or content."""

    outer: "Region | None"
    is_article: bool = False
    may_be_layout: bool = False
    """Its markers, and those of all boilerplate ancestors, are also used on layout wrappers."""
    has_content_mark: bool = False
    """It contains a title or a content element that is not inside nested boilerplate."""
    wraps_content: bool = False
    """It wraps the main text, so it is not treated as boilerplate."""


@dataclass(eq=False)
class Container:
    """An element that groups blocks. ``kind`` is its class, or the tag name for a section."""

    outer: "Container | None" = None
    kind: str = ""


class ElementContext(NamedTuple):
    """The markup context that text inherits from its enclosing elements."""

    element: str = ""
    block_tag: str = ""
    container: Container = Container()
    in_link: bool = False
    is_hidden: bool = False
    furniture: Region | None = None
    content: Region | None = None


class Block(NamedTuple):
    """A block-level run of text, with character references decoded and whitespace collapsed."""

    text: str
    link_density: float
    place: ElementContext

    @property
    def unlinked_length(self) -> float:
        return len(self.text) * (1 - self.link_density)

    @property
    def is_furniture(self) -> bool:
        return (
            self.place.furniture is not None and not self.place.furniture.wraps_content
        )


def parse_blocks(page: str) -> list[Block]:
    """Return the visible text blocks of a page in document order."""
    blocks, fragments = [], []
    for fragment in _iter_text_fragments(page):
        if fragment is not None:
            fragments.append(fragment)
        elif fragments:
            text = " ".join("".join(chunk for chunk, _ in fragments).split())
            link_chars = sum(
                len(" ".join(chunk.split()))
                for chunk, context in fragments
                if context.in_link
            )
            if text:
                blocks.append(Block(text, link_chars / len(text), fragments[0][1]))
            fragments = []
    return blocks


def unmark_layout_wrappers(blocks: Sequence[Block], min_length: int) -> None:
    """Stop treating a layout wrapper, such as a form spanning the whole body, as boilerplate.

    The wrapper must contain a title or marked content, and its unlinked text must be at least
    ``min_length`` characters and longer than all non-boilerplate text. Does nothing if the page
    already has marked content outside boilerplate.
    """
    non_boilerplate = [block for block in blocks if not block.is_furniture]
    if any(
        block.place.content and block.place.block_tag in TEXT_TAGS
        for block in non_boilerplate
    ):
        return
    sizes = Counter()
    for block in blocks:
        region = block.place.furniture
        if block.is_furniture and region.may_be_layout and region.has_content_mark:
            sizes[region] += block.unlinked_length
    for region, size in sizes.most_common(1):
        if size >= min_length and size > sum(
            block.unlinked_length for block in non_boilerplate
        ):
            _mark_content_wrappers(region)


def _iter_text_fragments(page: str) -> Iterator[tuple[str, ElementContext] | None]:
    """Yield each visible text fragment with its context, and None at each block boundary."""
    stack = [ElementContext()]
    open_tag_counts = Counter()
    after_break = False
    for text, name, attributes in _iter_tags(page):
        if text and not stack[-1].is_hidden:
            yield html.unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text)), stack[-1]
            after_break = after_break and text.isspace()
        if name in _BLOCK_TAGS or (name == "br" and after_break):
            yield None
        elif name == "br":
            yield " ", stack[-1]
        after_break = name == "br"

        is_end_tag = attributes is None
        if open_tag_counts[name] and (
            is_end_tag or _implicitly_closes(name, stack[-1])
        ):
            while (closed_tag := stack.pop().element) != name:
                open_tag_counts[closed_tag] -= 1
            open_tag_counts[name] -= 1
        if not (
            is_end_tag
            or name in _VOID_TAGS
            or (name == "svg" and attributes.endswith("/"))
        ):
            stack.append(_child_context(stack[-1], name, attributes))
            open_tag_counts[name] += 1
    yield None


def _iter_tags(page: str) -> Iterator[tuple[str, str, str | None]]:
    """Yield (preceding text, name, attributes) for each tag. Attributes are None for end tags."""
    position = 0
    while tag := _MARKUP_RE.search(page, position):
        name = (tag["name"] or "").lower()
        attributes = None if tag["closes"] else tag["attributes"]
        yield page[position : tag.start()], name, attributes
        position = tag.end()
        if (
            name in _RAW_TEXT_END_PATTERNS
            and attributes is not None
            and not attributes.endswith("/")
        ):
            position = _RAW_TEXT_END_PATTERNS[name].search(page, position).start()
    yield page[position:], "", None


def _implicitly_closes(name: str, context: ElementContext) -> bool:
    return name in _IMPLICITLY_CLOSED_TAGS and name in (
        context.element,
        context.block_tag,
    )


def _child_context(
    parent: ElementContext, name: str, attributes: str
) -> ElementContext:
    """Return the context of an element opened inside ``parent``."""
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_RE.findall(attributes)
    }
    hidden = (
        name in _HIDDEN_TAGS or "hidden" in attrs or attrs.get("aria-hidden") == "true"
    )
    if name not in _BLOCK_TAGS and "class" in attrs:
        hidden = hidden or bool(_label_words(attrs["class"]) & _ADVERT_WORDS)
    context = parent._replace(
        element=name,
        in_link=parent.in_link or (name == "a" and "href" in attrs),
        is_hidden=parent.is_hidden
        or hidden
        or bool(_HIDDEN_STYLE_RE.search(attrs.get("style", ""))),
    )
    if name not in _BLOCK_TAGS:
        return context

    labels = " ".join(attrs.get(key, "") for key in ("class", "id", "role", "itemprop"))
    # Skip headings, whose ids repeat their text, and html/body, whose classes describe the page.
    words = (
        set()
        if name in HEADING_TAGS or name in ("html", "body")
        else _label_words(labels)
    )
    boilerplate = parent.furniture
    content = parent.content
    in_article = content is not None and content.is_article
    markers = (words & _BOILERPLATE_WORDS) | ({name} & _BOILERPLATE_TAGS)
    if in_article or words & _CONTENT_WORDS - {"main"}:
        markers -= {"header"}
    if (
        boilerplate
        and not markers
        and (name in ("article", "h1") or words & _CONTENT_WORDS)
    ):
        boilerplate.has_content_mark = True

    if name == "main" or attrs.get("role") == "main":
        content = content if in_article else Region(content)
        _mark_content_wrappers(boilerplate)
    elif name == "h1" and in_article:
        _mark_content_wrappers(boilerplate)
    elif markers:
        is_layout = (
            name not in _STRICT_BOILERPLATE_TAGS and markers - {name} <= _LAYOUT_WORDS
        )
        in_layout = boilerplate is None or boilerplate.may_be_layout
        boilerplate = Region(boilerplate, may_be_layout=is_layout and in_layout)
    elif name == "article" and not in_article:
        content = Region(content, is_article=True)
    elif content is None and name in _CONTAINER_TAGS and words & _CONTENT_WORDS:
        content = Region(None)
    container = parent.container
    if name in _CONTAINER_TAGS:
        container = Container(
            container, name if name == "section" else attrs.get("class", "")
        )
    return context._replace(
        block_tag=name, container=container, furniture=boilerplate, content=content
    )


def _label_words(labels: str) -> set[str]:
    return {
        word.lower()
        for word in _NAME_PART_RE.findall(_MODIFIER_CLASS_RE.sub("", labels))
    }


def _mark_content_wrappers(region: Region | None) -> None:
    while region is not None and not region.wraps_content:
        region.wraps_content = True
        region = region.outer
