"""Extract the main text of web pages with a two-pass, rule-based block classifier.

Based on Pomikálek, *Removing boilerplate and duplicate content from web corpora* (2011). The
first pass classifies each block independently: blocks with high link density are boilerplate, and
long blocks with high stop word density are prose. Short blocks, lists, code and the like remain
unclassified, and the second pass labels them from their nearest classified neighbours.

Explicit markup takes precedence. Menus, footers, adverts, comments and so on are boilerplate
regardless of their text, unless the element turns out to be a layout wrapper around the main text.
If a page marks up its article, extraction is limited to it, and the article boundaries count as
prose in the second pass. Otherwise prose labels are trusted only inside the main container, if one
can be identified.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from deedmill.llm.html_blocks import (
    HEADING_TAGS,
    TEXT_TAGS,
    Block,
    Container,
    unmark_layout_wrappers,
    parse_blocks,
)
from deedmill.llm.texts import to_valid_utf8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a about after all an and are as at be been but by can for from had has have he her his i if
    in into is it its more not of on or our she so than that the their there they this to was we
    were when which who will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im
    ist mit nach nicht noch oder sich sie sind über um und von war werden wie wird zu zum zur
    à au aux avec ce cette dans de du elle en est et il ils je la le les mais ne nous ou par pas
    plus pour que qui sa se ses son sont sur un une vous
    al como con del el esta este fue ha las lo los más no o para pero por su sus una y""".split()
)

_PROSE = "prose"
_LIKELY = "likely"
_OPEN = "open"
_BOILERPLATE = "boilerplate"
_WORD_RE = re.compile(r"\w+")
# Comment section headings. A bare "Comments" is excluded because it could be an article section.
_COMMENTS_PATTERN = (
    "(?:comments?|responses?|replies|kommentare?|commentaires?|comentarios?)"
)
_COMMENT_HEADING_RE = re.compile(
    rf"(?:\d+|readers?'?) {_COMMENTS_PATTERN}(?: (?:on|to) [\"“].*)?|{_COMMENTS_PATTERN} \(\d+\)"
    r"|leave a (?:comment|reply)",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for the first pass. Lengths are in characters and densities are fractions."""

    short_length: int = 70
    long_length: int = 150
    low_stop_word_density: float = 0.1
    high_stop_word_density: float = 0.2
    low_link_density: float = 0.25
    high_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS


def main_text(
    html_col: str | Column, thresholds: BlockThresholds = BlockThresholds()
) -> Column:
    """Extract the main text of an HTML column as blocks in page order, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. The whole page is
    parsed, however long or malformed. Returns '' for null pages and pages without main text.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page.as_py(), thresholds) for page in pages], pa.string()
        )

    return F.arrow_udf(extract_batch, "string")(to_valid_utf8(html_col))


def extract_main_text(
    page: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Extract the main text of a single page. See ``main_text`` for the output format."""
    blocks = parse_blocks(page)
    unmark_layout_wrappers(blocks, thresholds.short_length)
    blocks = _drop_comment_sections(blocks, thresholds)
    article_blocks = _select_article_blocks(blocks)
    blocks = article_blocks or blocks
    labels = [_classify_block(block, thresholds) for block in blocks]
    if not article_blocks:
        _demote_outside_main_container(blocks, labels)
        if _PROSE not in labels:
            _promote_longest_block(blocks, labels, thresholds)
    keep_mask = _classify_by_context(blocks, labels, bool(article_blocks))
    return "\n\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def _drop_comment_sections(
    blocks: Sequence[Block], thresholds: BlockThresholds
) -> list[Block]:
    """Drop sections that follow body text and have a heading such as "3 comments"."""
    filtered_blocks = []
    seen_text = False
    comment_heading_tag = None
    for block in blocks:
        tag = block.place.block_tag
        if not block.is_furniture:
            if tag in HEADING_TAGS and (
                comment_heading_tag is None or tag <= comment_heading_tag
            ):
                seen_text = seen_text and tag != "h1"
                starts_comments = seen_text and _COMMENT_HEADING_RE.fullmatch(
                    block.text
                )
                comment_heading_tag = tag if starts_comments else None
            elif tag not in HEADING_TAGS:
                seen_text = (
                    seen_text or block.unlinked_length >= thresholds.short_length
                )
        if comment_heading_tag is None:
            filtered_blocks.append(block)
    return filtered_blocks


def _select_article_blocks(blocks: Sequence[Block]) -> list[Block]:
    """Return the blocks marked up as the article, falling back to those marked up as content.

    The markup is trusted if it covers the title or over a third of the unlinked, non-boilerplate
    text. To exclude teasers, articles without a title must be at least half as long as the longest.
    """
    blocks = [block for block in blocks if not block.is_furniture]
    sizes = Counter()
    for block in blocks:
        sizes[block.place.content] += block.unlinked_length
    title_regions = {
        block.place.content for block in blocks if block.place.block_tag == "h1"
    }
    regions = [region for region in sizes if region is not None]
    articles = [region for region in regions if region.is_article]
    max_size = max((sizes[region] for region in articles), default=0)
    articles = [
        region
        for region in articles
        if region in title_regions or 2 * sizes[region] >= max_size
    ]
    for selected in (
        title_regions.intersection(articles) or set(articles),
        set(regions),
    ):
        if (
            selected & title_regions
            or 3 * sum(sizes[region] for region in selected) > sizes.total()
        ):
            return [block for block in blocks if block.place.content in selected]
    return []


def _classify_block(block: Block, thresholds: BlockThresholds) -> str:
    if block.is_furniture:
        return _BOILERPLATE
    if (
        block.link_density > thresholds.high_link_density
        and block.place.block_tag != "h1"
    ):
        return _BOILERPLATE
    if len(block.text) < thresholds.short_length:
        return _OPEN
    words = _WORD_RE.findall(block.text.lower())
    density = sum(map(thresholds.stop_words.__contains__, words)) / max(len(words), 1)
    if density < thresholds.low_stop_word_density:
        return _OPEN
    is_prose = (
        len(block.text) >= thresholds.long_length
        and density >= thresholds.high_stop_word_density
        and block.link_density <= thresholds.low_link_density
    )
    return _PROSE if is_prose else _LIKELY


def _demote_outside_main_container(blocks: Sequence[Block], labels: list[str]) -> None:
    """Demote prose outside the main container, such as unmarked comments, to ``_LIKELY``.

    The main container is the one whose paragraphs follow the title, if they hold at least a fifth
    of the text, or else one with three or more paragraphs that hold at least half. Siblings of the
    same kind are treated as part of it.
    """
    candidates = [index for index, label in enumerate(labels) if label != _BOILERPLATE]
    paragraphs = defaultdict(list)
    after_title = False
    lead_containers = []
    for index in candidates:
        context = blocks[index].place
        if context.block_tag in TEXT_TAGS:
            paragraphs[context.container].append(index)
            lead_containers += [context.container] * after_title
        after_title = (
            context.block_tag == "h1"
            or after_title
            and context.block_tag not in TEXT_TAGS
        )

    sizes = {
        container: sum(len(blocks[index].text) for index in indices)
        for container, indices in paragraphs.items()
    }
    total = sum(len(blocks[index].text) for index in candidates)
    main = max(lead_containers, key=sizes.get, default=None)
    if main is not None and 5 * sizes[main] >= total:
        labels[paragraphs[main][0]] = _PROSE
    else:
        main = max(sizes, key=sizes.get, default=None)
        if len(paragraphs[main]) < 3 or 2 * sizes[main] < total:
            return

    in_main: dict[Container | None, bool] = {None: False, main: True}
    for index in (index for index in candidates if labels[index] == _PROSE):
        path, container = [], blocks[index].place.container
        while container not in in_main:
            path.append(container)
            is_matching_sibling = main.kind and (container.outer, container.kind) == (
                main.outer,
                main.kind,
            )
            container = main if is_matching_sibling else container.outer
        in_main |= dict.fromkeys(path, in_main[container])
        if not in_main[container]:
            labels[index] = _LIKELY


def _promote_longest_block(
    blocks: Sequence[Block], labels: list[str], thresholds: BlockThresholds
) -> None:
    """Seed the second pass with one prose block, for short pages or unsupported languages."""
    candidates = [
        (label == _LIKELY, len(block.text), index)
        for index, (block, label) in enumerate(zip(blocks, labels))
        if label == _LIKELY
        or (label == _OPEN and len(block.text) >= thresholds.long_length)
    ]
    if candidates:
        labels[max(candidates)[-1]] = _PROSE


def _classify_by_context(
    blocks: Sequence[Block], labels: Sequence[str], in_article: bool
) -> list[bool]:
    positions = range(len(blocks))
    prev_classified = _nearest_classified_positions(labels, positions)
    next_classified = _nearest_classified_positions(labels, positions[::-1])
    keep_mask = [label == _PROSE for label in labels]
    next_is_kept = in_article
    for index in reversed(positions):
        context, label = blocks[index].place, labels[index]
        if label in (_LIKELY, _OPEN):
            prose_neighbours = [
                neighbour
                for neighbour in (prev_classified[index], next_classified[index])
                if (in_article if neighbour is None else labels[neighbour] == _PROSE)
            ]
            adjacent_to_prose = bool(prose_neighbours) and (
                in_article
                or blocks[prose_neighbours[0]].place.container == context.container
            )
            if len(prose_neighbours) == 2:
                keep_mask[index] = True
            elif context.block_tag in HEADING_TAGS:
                keep_mask[index] = next_is_kept or (
                    in_article and context.block_tag == "h1"
                )
            elif label == _LIKELY:
                keep_mask[index] = in_article or adjacent_to_prose
            else:
                keep_mask[index] = adjacent_to_prose and context.block_tag in TEXT_TAGS
        next_is_kept = keep_mask[index]
    return keep_mask


def _nearest_classified_positions(
    labels: Sequence[str], positions: range
) -> dict[int, int | None]:
    """Map each position to the previous prose or boilerplate position in iteration order."""
    nearest, last = {}, None
    for index in positions:
        nearest[index] = last
        if labels[index] in (_PROSE, _BOILERPLATE):
            last = index
    return nearest
