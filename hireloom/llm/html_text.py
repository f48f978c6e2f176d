"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by its length, stop word density and link density.
This resolves prose and link lists, but not headings or short paragraphs. The second pass gives these the
label of their nearest classified neighbours (after Pomikálek, "Removing boilerplate and duplicate content from
web corpora", 2011).

User comments and notices are also prose and can only be identified by markup, so blocks that the page marks as
boilerplate are excluded from both passes. An <article> or <main> is only a hint: if it contains most of the
page's prose, its unclassified blocks are biased towards content. Blocks outside it are still classified.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from hireloom.llm.batches import with_results
from hireloom.llm.documents import text_or_empty
from hireloom.llm.html_blocks import HEADINGS, Block, Page, parse_page

# Common function words of English, German, French and Spanish, in that order.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he in is it its not of on or she that the their they this
    to was we were which will with you
    als auch auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu
    au avec ce dans de du elle en est et il la le les ne par pas pour que qui sur un une
    al como con del el las lo los no para por se su una y""".split()
)
PROSE_TAGS = HEADINGS | {
    "blockquote",
    "dd",
    "dt",
    "figcaption",
    "li",
    "p",
    "pre",
    "td",
    "th",
}
SENTENCE_END = re.compile(r"[.!?](?!\w)|[。！？।۔؟։።]")
MAX_KEYWORD_CHARS, MAX_KEYWORD_WORDS = 20, 4


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first classification pass. Lengths are in characters."""

    short_chars: int = 70
    long_chars: int = 200
    min_stop_density: float = 0.1
    max_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS

    def is_prose(self, block: Block, min_chars: int) -> bool:
        if len(block.text) < min_chars:
            return False
        words = block.text.lower().split()
        stop_word_count = sum(
            word.strip(string.punctuation) in self.stop_words for word in words
        )
        return stop_word_count >= self.min_stop_density * len(words)

    def is_keyword_list(self, block: Block) -> bool:
        """Check whether a long block lacks both stop words and sentence endings (prose in other languages has the latter).

        A paragraph may also hold a table or code, so it only qualifies if its words are comma-separated.
        """
        if len(block.text) < self.long_chars or SENTENCE_END.search(block.text):
            return False
        words = block.text.lower().split()
        tag = block.element.block_tag
        if any(word.strip(string.punctuation) in self.stop_words for word in words):
            return False
        if tag in PROSE_TAGS:
            return tag != "pre" and len(words) <= MAX_KEYWORD_WORDS * block.text.count(
                ","
            )
        return len(block.text) <= MAX_KEYWORD_CHARS * len(words)

    def prose_chars(self, block: Block) -> int:
        """Return the block's length if it is prose in any language, otherwise 0."""
        if (
            len(block.text) < self.short_chars
            or block.link_density > self.max_link_density
        ):
            return 0
        return (
            len(block.text)
            if SENTENCE_END.search(block.text) or self.is_prose(block, 0)
            else 0
        )

    def label(self, block: Block, min_chars: int) -> bool | None:
        """Return True for content, False for boilerplate, or None if the block cannot be classified without context."""
        if (
            block.link_density > self.max_link_density
            and block.element.block_tag != "h1"
        ):
            return False
        if self.is_prose(block, min_chars):
            return True
        return False if self.is_keyword_list(block) else None


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add the main ``text`` extracted from ``html`` and its length ``n_chars``, replacing columns with those names.

    Blocks are separated by blank lines. A null or empty page, or one without content, yields an empty
    string. Each row is processed independently, in time linear in its length, without a shuffle.
    """

    def extract_batch(html_batch: pa.Array) -> tuple[list[str], list[int]]:
        texts = [main_text(parse_page(html), rules) for html in html_batch.to_pylist()]
        return texts, [len(text) for text in texts]

    return with_results(
        pages, extract_batch, "text string, n_chars bigint", text_or_empty("html")
    )


def main_text(page: Page, rules: BlockRules) -> str:
    blocks, article_indices = _candidate_blocks(page, rules)
    content_mask = _classify_blocks(blocks, rules, len(article_indices) == len(blocks))
    if len(article_indices) < len(blocks):
        for i, is_content in zip(
            article_indices,
            _classify_blocks([blocks[i] for i in article_indices], rules, True),
        ):
            content_mask[i] = is_content
    return "\n\n".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _classify_blocks(
    blocks: list[Block], rules: BlockRules, in_article: bool
) -> list[bool]:
    labels = [rules.label(block, rules.long_chars) for block in blocks]
    if not any(labels):
        labels = [rules.label(block, rules.short_chars) for block in blocks]

    # Treat the boundaries of a marked-up article as content, and those of a whole page as boilerplate.
    depths = [block.shared_depth for block in blocks]
    preceding = _nearest_classified_neighbours(zip(blocks, labels, depths), in_article)
    following = list(
        _nearest_classified_neighbours(
            zip(blocks[::-1], labels[::-1], [0, *depths[:0:-1]]), in_article
        )
    )[::-1]
    return [
        _inherits_content(block, *neighbours, in_article) if label is None else label
        for block, label, *neighbours in zip(blocks, labels, preceding, following)
    ]


class _Neighbour(NamedTuple):
    is_content: bool
    tag: str = ""
    levels_up: int = 0
    """The number of levels from the neighbour up to its common ancestor with the unclassified block."""


def _nearest_classified_neighbours(
    entries: Iterable[tuple[Block, bool | None, int]], boundary_label: bool
) -> Iterator[_Neighbour]:
    """For each block, yield the nearest classified block that precedes it in traversal order."""
    last_element = None
    last_label = boundary_label
    ancestor_depth = 0
    for block, label, shared_depth in entries:
        ancestor_depth = min(ancestor_depth, shared_depth)
        yield (
            _Neighbour(
                last_label,
                last_element.block_tag,
                last_element.block_depth - ancestor_depth,
            )
            if last_element
            else _Neighbour(boundary_label)
        )
        if label is not None:
            last_element = block.element
            last_label = label
            ancestor_depth = block.element.block_depth


def _inherits_content(
    block: Block, preceding: _Neighbour, following: _Neighbour, in_article: bool
) -> bool:
    """Return the neighbours' label if they agree, otherwise whether the block is structured like its content neighbour."""
    if preceding.is_content == following.is_content:
        return preceding.is_content
    tag = block.element.block_tag
    content_neighbour = preceding if preceding.is_content else following
    is_headline = tag == "h1" and following.is_content and following.levels_up <= 2
    return (
        in_article
        or is_headline
        or (
            content_neighbour.levels_up <= 1
            and (tag in PROSE_TAGS or tag == content_neighbour.tag)
        )
    )


def _candidate_blocks(page: Page, rules: BlockRules) -> tuple[list[Block], list[int]]:
    """Return the candidate content blocks and the indices of those that the markup reliably identifies as the article."""
    blocks = _remove_boilerplate(page)
    prose_lengths = [rules.prose_chars(block) for block in blocks]

    def contains_most_prose(scope: str) -> bool:
        scope_chars = sum(
            length
            for block, length in zip(blocks, prose_lengths)
            if getattr(block.element, scope)
        )
        return 2 * scope_chars > sum(prose_lengths) or not any(prose_lengths)

    for scope in ("in_article", "in_main"):
        scope_indices = [
            i for i, block in enumerate(blocks) if getattr(block.element, scope)
        ]
        if contains_most_prose(scope) and any(
            blocks[i].link_density <= rules.max_link_density for i in scope_indices
        ):
            return blocks, scope_indices

    # A container matched only by keyword is a weaker signal: it must contain prose, unless the page has none at all.
    container_blocks = [
        block
        for block in blocks
        if block.element.in_content_box or block.element.block_tag == "h1"
    ]
    prose_blocks = [block for block in blocks if rules.label(block, rules.short_chars)]
    if contains_most_prose("in_content_box") and any(
        block.element.in_content_box for block in prose_blocks or blocks
    ):
        return container_blocks, (
            [] if prose_blocks else list(range(len(container_blocks)))
        )
    return blocks, []


def _remove_boilerplate(page: Page) -> list[Block]:
    """Drop blocks marked as boilerplate, keeping article headings and ignoring markers on wrappers of the main content."""
    for block in page.blocks:
        if boilerplate := block.element.furniture:
            boilerplate.chars += len(block.text)
            boilerplate.holds_headline |= block.element.block_tag == "h1"
    for child in reversed(page.furniture):
        if parent := child.outer:
            parent.chars += child.chars
            parent.holds_headline |= child.holds_headline
            parent.holds_main |= child.holds_main

    page_chars = sum(len(block.text) for block in page.blocks)
    excluded = set()
    for node in page.furniture:
        is_wrapper = node.holds_main or (
            node.holds_headline and 2 * node.chars > page_chars and not node.is_header
        )
        if node.outer in excluded or not is_wrapper:
            excluded.add(node)

    def is_article_heading(block: Block) -> bool:
        element = block.element
        boilerplate = block.element.furniture
        in_article_header = (
            element.in_article
            and boilerplate.is_header
            and boilerplate.outer not in excluded
        )
        return in_article_header and element.block_tag in HEADINGS

    return [
        block
        for block in page.blocks
        if block.element.furniture not in excluded or is_article_heading(block)
    ]
