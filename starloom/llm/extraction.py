"""Extract the main text of web pages as the maximum-scoring subsequence of words and tags.

Every word and tag has a kind and a zone: inside the page's marked article region, outside it, on
its edge, or on a page with no article markup. The probability that each kind is main content is
estimated from labelled pages. Words score that probability and tags score its logarithm, so words
are always rewarded and tags always penalised (after Pasternack and Roth, WWW 2009).
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import text_or_empty, with_computed_columns
from starloom.llm.html_layout import (
    HEADING_TAGS,
    TABLE_TAGS,
    TEXT_BLOCK_TAGS,
    Block,
    Element,
    Tag,
    parse_layout,
)

# Prior content probabilities and their pseudo-count. A "box" is a container, and a "seam" is the
# pair of tags between two containers used as paragraphs. "Stray" words lie outside the main body
# of text, and "furniture" is boilerplate.
WORD_PRIORS = {"prose": 0.9, "headline": 0.9, "link": 0.05, "stray": 0.05}
TAG_PRIORS = {
    "text": 0.9,
    "seam": 0.8,
    "table": 0.6,
    "box": 0.1,
    "anchor": 0.1,
    "furniture": 0.2,
}
ZONE_PRIORS = {"inside": 0.99, "outside": 0.001, "edge": 1e-30}
PRIOR_WEIGHT = 200

# Minimum word count credited to a headline, so even a short one outweighs a few container tags.
HEADLINE_WORDS = 12
# Down-weight text in its own container: it locates the article less reliably than paragraphs do.
BOXED_SHARE = 0.25
BYLINE_WORDS = 6
RECORD_TAGS = ("div", "li", "section")

Weights = Mapping[tuple[str, str], float]


class Token(NamedTuple):
    """A tag, or one block's ``text`` with its word ``count``."""

    zone: str
    kind: str
    count: int = 1
    text: str = ""


def fit_weights(pages: DataFrame, label: str | None = None) -> Weights:
    """Fit a weight for each (zone, kind) pair from all labelled pages.

    ``label`` names a column containing the main text, one line per block. If it is omitted or null,
    labels are inferred from article markup and pages without any are skipped. Each labelled page
    also counts towards the "unmarked" zone, to train the weights for pages without article markup.
    """
    label_col = F.col(label) if label else F.lit(None)
    labelled = pages.select(text_or_empty("html"), label_col.cast("string")).toDF(
        "html", "known"
    )
    counts = labelled.mapInArrow(
        _count_tokens, "zone string, kind string, kept long, seen long"
    )
    totals = counts.groupBy("zone", "kind").sum("kept", "seen").collect()
    return weights_from_counts(
        {(zone, kind): (n_content, n) for zone, kind, n_content, n in totals}
    )


def weights_from_counts(counts: Mapping[tuple[str, str], tuple[int, int]]) -> Weights:
    """Compute smoothed weights from the content and total counts of each (zone, kind) pair."""
    weights = {}
    for zone in ("unmarked", *ZONE_PRIORS):
        for kind, default in (WORD_PRIORS | TAG_PRIORS).items():
            prior, (n_content, n) = ZONE_PRIORS.get(zone, default), counts.get(
                (zone, kind), (0, 0)
            )
            # The floor stops one common template from over-penalising a tag on all other sites.
            prob = max(
                (n_content + prior * PRIOR_WEIGHT) / (n + PRIOR_WEIGHT), prior / 2
            )
            weights[zone, kind] = prob if kind in WORD_PRIORS else math.log(prob)
    return weights


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add or replace a ``text`` column with the main text of each full ``html`` page.

    Blocks are joined with newlines, with character references decoded and whitespace collapsed.
    Scripts, forms, adverts and other boilerplate are removed even inside the selected region. Null,
    empty and boilerplate-only pages yield an empty string. Ties go to the first region.
    """

    def extract(chunks: Iterator[pa.Array]) -> Iterator[list]:
        for chunk in chunks:
            yield [[extract_page_text(page, weights) for page in chunk.to_pylist()]]

    return with_computed_columns(pages, text_or_empty("html"), extract, "text string")


def extract_page_text(page: str, weights: Weights) -> str:
    tokens = tokenize(page)
    region = max_sum_subarray([weights[token[:2]] * token.count for token in tokens])
    return "\n".join(token.text for token in tokens[region] if token.text)


def max_sum_subarray(scores: Sequence[float]) -> slice:
    """Return the first contiguous slice with the largest positive sum (Kadane's algorithm)."""
    best = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best = slice(start, position + 1)
            best_sum = running_sum
    return best


def tokenize(page: str) -> list[Token]:
    """Split a page into word and tag tokens. Each boilerplate subtree counts as a single tag."""
    items = parse_layout(page)
    texts = [item.text() if isinstance(item, Block) else "" for item in items]
    non_empty = [(item, text) for item, text in zip(items, texts) if text]
    blocks = [(block.element, text) for block, text in non_empty]
    marker = _detect_article_marker(blocks)
    peripheral = _find_peripheral_blocks(non_empty) | _find_comment_blocks(blocks)

    def get_zone(element: Element) -> str:
        return (
            "unmarked"
            if not marker
            else "inside" if getattr(element, marker) else "outside"
        )

    tokens = []
    for index, (item, text) in enumerate(zip(items, texts)):
        element = item.element
        if text:
            tokens += _word_tokens(item, text, get_zone(element), element in peripheral)
        elif isinstance(item, Block) or element.parent.in_furniture:
            continue
        elif element.in_furniture:
            tokens += [Token(get_zone(element.parent), "furniture")] * item.opens
        elif get_zone(element) != get_zone(element.parent):
            tokens.append(Token("edge", "box"))
        elif item.opens and _is_sibling_boundary(items[index - 2 : index + 2]):
            tokens[-1] = Token(get_zone(element), "seam")
        else:
            tokens.append(Token(get_zone(element), _classify_tag(element)))
    return tokens


def _is_sibling_boundary(items: list[Block | Tag]) -> bool:
    """Check for a container's text and end tag, then a matching sibling's start tag and text."""
    if list(map(type, items)) != [Block, Tag, Tag, Block]:
        return False
    left, closed, right, _ = (item.element for item in items)
    return left is closed and _classify_tag(left) == "box" and left.is_like(right)


def _detect_article_marker(blocks: list[tuple[Element, str]]) -> str | None:
    """Return the flag that marks the article, if any, ignoring teasers beside an unmarked one."""
    page_size = sum(len(text) for _, text in blocks)
    for marker in ("in_article", "in_main"):
        marked = [
            (element, text) for element, text in blocks if getattr(element, marker)
        ]
        has_headline = any(element.name == "h1" for element, _ in marked)
        if has_headline or 4 * sum(len(text) for _, text in marked) > page_size:
            return marker
    return None


def _find_peripheral_blocks(blocks: list[tuple[Block, str]]) -> set[Element]:
    """Find blocks outside the main content container.

    That is the element with the most text, expanded to cover its headline or matching siblings.
    """
    sizes = Counter()
    for block, text in blocks:
        container, node = block.holder(), block.element
        is_paragraph = (
            node is container
            or node.parent is container
            and node.name in TEXT_BLOCK_TAGS
        )
        non_link_size = len(text) - len(block.text(links_only=True))
        sizes[container] += (
            non_link_size if is_paragraph else BOXED_SHARE * non_link_size
        )
    if not sizes:
        return set()
    main, elements = max(sizes, key=sizes.get), [block.element for block, _ in blocks]
    headlines = [
        e for e in elements if e.name == "h1" and (e.number < main.number or e in main)
    ]
    is_named = main.classes or main.name not in ("div", "td")
    n_matching = sum(map(main.is_like, sizes))
    if not headlines and (is_named and n_matching > 1 or main.name in TEXT_BLOCK_TAGS):
        main = main.parent
    while headlines and headlines[-1] not in main:
        main = main.parent
    return {element for element in elements if element not in main}


def _find_comment_blocks(blocks: list[tuple[Element, str]]) -> set[Element]:
    """The blocks of sibling boxes that each open with a byline, as unnamed comments do."""
    node_blocks = defaultdict(list)
    siblings = defaultdict(list)
    page_size = sum(len(text) for _, text in blocks)
    for element, text in blocks:
        for node in (element, element.parent):
            node_blocks[node].append((element, text))
    for node, ((first, text), *rest) in node_blocks.items():
        is_byline = text.count(" ") < BYLINE_WORDS and first.name not in HEADING_TAGS
        if (
            is_byline
            and rest
            and node
            and node.name in RECORD_TAGS
            and 2 * node.size < page_size
        ):
            siblings[node.parent, node.name, node.classes].append(node)
    repeated = (node for group in siblings.values() if len(group) > 1 for node in group)
    return {element for node in repeated for element, _ in node_blocks[node]}


def _classify_tag(element: Element) -> str:
    if element.name in TABLE_TAGS:
        return "table"
    return "text" if element.name in TEXT_BLOCK_TAGS else "box"


def _word_tokens(
    block: Block, text: str, zone: str, is_peripheral: bool
) -> list[Token]:
    # Estimate the word count from text length for languages written without spaces.
    count = max(text.count(" ") + 1, len(text) // 10)
    if block.element.name == "h1":
        return [Token(zone, "headline", max(count, HEADLINE_WORDS), text)]
    if 2 * len(block.text(links_only=True)) > len(text):
        return [
            Token(zone, "anchor"),
            Token(zone, "link", count, text),
            Token(zone, "anchor"),
        ]
    return [Token(zone, "stray" if is_peripheral else "prose", count, text)]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    content, totals = Counter(), Counter()
    for batch in batches:
        for page, label_text in zip(*batch.columns):
            tokens = tokenize(page.as_py())
            positions = _content_positions(tokens, label_text.as_py())
            for i, token in enumerate(tokens if positions else ()):
                for zone in {token.zone, "unmarked"}:
                    totals[zone, token.kind] += token.count
                    content[zone, token.kind] += token.count * (
                        positions[0] <= i <= positions[-1]
                    )
    if totals:
        columns = zip(
            *((*feature, content[feature], count) for feature, count in totals.items())
        )
        yield pa.record_batch(
            list(map(list, columns)), names=["zone", "kind", "kept", "seen"]
        )


def _content_positions(tokens: list[Token], label_text: str | None) -> list[int]:
    if label_text is None:
        return [
            i for i, token in enumerate(tokens) if token.text and token.zone == "inside"
        ]
    lines = set(label_text.split("\n"))
    return [i for i, token in enumerate(tokens) if token.text and token.text in lines]
