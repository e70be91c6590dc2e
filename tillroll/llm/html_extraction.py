"""Main text extraction from HTML using two-pass, rule-based block classification (after Pomikálek, 2011)."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import sanitize_text
from tillroll.llm.html_blocks import Block, Region, parse_blocks
from tillroll.shipping import ship_library

# The most common function words in English, French, German and Spanish, in that order.
STOP_WORDS = frozenset(
    """a an and are as at be been but by can for from had has have he her his if in is it its not of on or she that
    the their there they this to was we were which will with would you
    à au aux avec ce dans de des du elle en est et il la le les mais ne nous ou par pas plus pour que qui se sont
    sur un une
    als am auch auf aus bei das dass dem den der des die ein eine er es für hat im ist mit nach nicht sich sie sind
    und von war wie wird zu
    al como con del el ha las lo los más no o para pero por su sus una y""".split()
)


class BlockLabel(Enum):
    GOOD = auto()
    BAD = auto()
    NEARLY_GOOD = auto()
    AMBIGUOUS = auto()


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass thresholds. Lengths are in characters; densities are fractions of words or characters."""

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.25
    max_link_density_in_article: float = 0.5
    min_hinted_share: float = 0.1


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Add `text`, the main content of the full `html` without menus, headers, footers, ads, forms or comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document
    order with a blank line. Null or empty HTML, or a page with no main content, yields an empty string. Pages are
    processed independently without a shuffle, so duplicate rows are preserved and empty input yields empty output.
    Other columns pass through unchanged, including nulls; an existing `text` column is replaced.
    """
    ship_library(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), thresholds) for html in html_batch],
            pa.string(),
        )

    return pages.withColumn("text", extract(sanitize_text("html")))


def extract_page_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Extract the main text from a single page.

    If the markup identifies the article, only that region is classified and its boundaries count as good
    neighbours. Otherwise all blocks are classified and the page boundaries count as bad neighbours.
    """
    blocks = parse_blocks(html)
    region = _select_content_region(blocks, thresholds)
    in_article = region >= Region.MAIN
    if in_article:
        blocks = [block for block in blocks if block.region >= region]
    labels = [_classify_block(block, thresholds, in_article) for block in blocks]
    return "\n\n".join(
        block.text
        for block, is_good in zip(
            blocks, _resolve_ambiguous_blocks(blocks, labels, in_article)
        )
        if is_good
    )


def _select_content_region(
    blocks: Sequence[Block], thresholds: BlockThresholds
) -> Region:
    """Return the highest-confidence region with prose, ignoring a `MAIN` hint that excludes nearly all of the prose."""
    prose_chars = Counter()
    for block in blocks:
        if (
            block.region >= Region.UNMARKED
            and not block.is_heading
            and block.link_density <= thresholds.max_link_density
        ):
            prose_chars[block.region] += len(block.text)
    region = max(
        prose_chars or (block.region for block in blocks), default=Region.UNMARKED
    )
    is_weak_hint = (
        region is Region.MAIN
        and prose_chars[region] < thresholds.min_hinted_share * prose_chars.total()
    )
    return Region.UNMARKED if is_weak_hint else region


def _classify_block(
    block: Block, thresholds: BlockThresholds, in_article: bool
) -> BlockLabel:
    """First pass: classify a block by its own link density, length and stop-word density."""
    if block.region < Region.UNMARKED:
        return BlockLabel.BAD
    if block.link_density > (
        thresholds.max_link_density_in_article
        if in_article
        else thresholds.max_link_density
    ):
        return (
            BlockLabel.AMBIGUOUS if in_article and block.is_heading else BlockLabel.BAD
        )
    if len(block.text) < thresholds.short_length:
        return BlockLabel.AMBIGUOUS
    words = block.text.lower().replace(",", " ").replace(".", " ").split()
    stop_density = sum(map(thresholds.stop_words.__contains__, words)) / max(
        len(words), 1
    )
    if stop_density >= thresholds.high_stop_density and (
        in_article or len(block.text) >= thresholds.long_length
    ):
        return BlockLabel.GOOD
    if stop_density >= thresholds.low_stop_density:
        return BlockLabel.NEARLY_GOOD
    # Articles may contain tables, code or other languages, which have few stop words.
    return BlockLabel.AMBIGUOUS if in_article else BlockLabel.BAD


def _resolve_ambiguous_blocks(
    blocks: Sequence[Block], labels: Sequence[BlockLabel], in_article: bool
) -> list[bool]:
    """Second pass: resolve each undecided block from its nearest `GOOD` or `BAD` neighbours.

    If they disagree, the block is kept if it is `NEARLY_GOOD`, is inside the article, shares a container with the
    good neighbour, or is a heading above it. If the page has no `GOOD` block, `NEARLY_GOOD` blocks are promoted.
    """
    if BlockLabel.GOOD not in labels:
        labels = [
            BlockLabel.GOOD if label is BlockLabel.NEARLY_GOOD else label
            for label in labels
        ]
    decisions = [
        (
            (label is BlockLabel.GOOD, block.container)
            if label in (BlockLabel.GOOD, BlockLabel.BAD)
            else None
        )
        for block, label in zip(blocks, labels)
    ]

    def forward_fill(
        values: Sequence[tuple[bool, int] | None],
    ) -> list[tuple[bool, int | None]]:
        return list(
            accumulate(
                values, lambda last, value: value or last, initial=(in_article, None)
            )
        )[1:]

    keep_mask = []
    for block, label, before, after in zip(
        blocks, labels, forward_fill(decisions), forward_fill(decisions[::-1])[::-1]
    ):
        is_attached = (True, block.container) in (before, after) or (
            block.is_heading and after[0]
        )
        keep_mask.append(
            before[0]
            if before[0] == after[0]
            else in_article or label is BlockLabel.NEARLY_GOOD or is_attached
        )
    return keep_mask
