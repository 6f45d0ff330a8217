"""Extract the main text of web pages with a two-pass, rule-based block classifier (after Pomikálek, 2011).

The first pass classifies each block independently by length, link density and stop word density. The second pass labels
blocks that were too short to classify, using the nearest good or bad block on either side. Semantic markup is not
required, but is combined with the first-pass labels when present: elements marked as menus, adverts or comments are
dropped unless they contain the headline and good prose, and article markup is trusted unless all the good prose is
outside it. Pages in a language with no known stop words are classified by length and link density only.

Null or empty pages produce empty text, and very long pages are not truncated. Rows are processed independently, so
duplicate rows get identical text. Empty input produces an empty DataFrame. Other columns pass through unless
overwritten by an output column of the same name.
"""

import re
from collections.abc import Iterator, Sequence, Set
from enum import Enum
from itertools import dropwhile, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.llm.markup import TextBlock, ElementContext, extract_text_blocks
from candlehouse.llm.texts import blockwise_udf, sanitize_text

SHORT_CHARS = 70
LONG_CHARS = 200
MIN_STOP_WORD_SHARE = 0.1
MAX_LINK_SHARE = 0.25
MAX_LINK_SHARE_IN_ARTICLE = 0.6

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he i in is it not of on or she that the they this to was we
    were which will with you
    aber als am auch auf aus bei das dem den der des die ein eine er es für ich im ist mit nach nicht sich sie und von
    war wie zu
    au aux avec ce dans de du elle en est et il la le les ne nous ou par pas plus pour que qui se sur un une vous
    al como con del el las lo los más no para pero por su una y
    """.split())

# Comment section headings in the same languages.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |(?:reader|user)s?'? |leave a )?(?:comments?|reply|replies|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
_WORD = re.compile(r"\w+")


class BlockLabel(Enum):
    GOOD = "good"
    BAD = "bad"
    NEARLY_GOOD = "nearly good"
    SHORT = "short"


_LabelledBlock = tuple[TextBlock, BlockLabel]


def extract_main_text(pages: DataFrame, stop_words: Set[str] = STOP_WORDS) -> DataFrame:
    """Add ``text`` (the main content of ``html``, one block per line) and ``n_chars`` (its length in code points)."""

    def extract_batch(html_pages: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page, stop_words) for page in html_pages.to_pylist()],
            pa.string(),
        )

    extracted_df = pages.withColumn(
        "text", blockwise_udf(extract_batch, "string")(sanitize_text("html"))
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def main_text(page: str, stop_words: Set[str] = STOP_WORDS) -> str:
    labelled = _apply_markup_rules(
        _judge_alone(list(extract_text_blocks(page)), stop_words)
    )
    return "\n".join(
        block.text
        for (block, _), keep in zip(labelled, _judge_by_neighbours(labelled))
        if keep
    )


def _judge_alone(
    blocks: Sequence[TextBlock], stop_words: Set[str]
) -> list[_LabelledBlock]:
    def is_prose(block: TextBlock) -> bool:
        words = _WORD.findall(block.text.lower())
        return sum(map(stop_words.__contains__, words)) >= MIN_STOP_WORD_SHARE * max(
            len(words), 1
        )

    def classify_block(block: TextBlock, has_prose: bool) -> BlockLabel:
        in_article = block.place.article is not None
        is_long = len(block.text) >= LONG_CHARS
        if block.link_share > (
            MAX_LINK_SHARE_IN_ARTICLE if in_article else MAX_LINK_SHARE
        ):
            return BlockLabel.SHORT if block.place.heading else BlockLabel.BAD
        if block.place.heading == 1:
            return BlockLabel.GOOD
        if len(block.text) < SHORT_CHARS or "©" in block.text:
            return BlockLabel.SHORT
        if has_prose or not is_known_language:
            return BlockLabel.GOOD if is_long else BlockLabel.NEARLY_GOOD
        return BlockLabel.BAD if is_long and not in_article else BlockLabel.SHORT

    prose_flags = [
        (block, len(block.text) >= SHORT_CHARS and is_prose(block)) for block in blocks
    ]
    is_known_language = any(
        has_prose and not _is_boilerplate(block.place)
        for block, has_prose in prose_flags
    )
    return [
        (block, classify_block(block, has_prose)) for block, has_prose in prose_flags
    ]


def _apply_markup_rules(labelled: Sequence[_LabelledBlock]) -> list[_LabelledBlock]:
    """Return candidate article blocks. The rest are dropped so that they do not separate two good neighbours."""
    good_contexts = [
        block.place
        for block, label in labelled
        if label is BlockLabel.GOOD and not block.place.furniture
    ]
    headline_containers = {
        context.suspect for context in good_contexts if context.heading == 1
    }
    wrappers = headline_containers.intersection(
        context.suspect for context in good_contexts if not context.heading
    )
    labelled = list(
        _drop_comment_sections(
            [item for item in labelled if not _is_boilerplate(item[0].place, wrappers)]
        )
    )
    article_blocks = [item for item in labelled if item[0].place.article is not None]
    if _has_good_block(article_blocks) or (
        article_blocks and not _has_good_block(labelled)
    ):
        return article_blocks
    if _has_good_block(labelled):
        return _drop_before_headline(labelled)
    return [
        (block, BlockLabel.GOOD if label is BlockLabel.NEARLY_GOOD else label)
        for block, label in labelled
    ]


def _is_boilerplate(
    context: ElementContext, wrappers: Set[int | None] = frozenset()
) -> bool:
    in_page_header = context.header and not (
        context.heading and context.article is not None
    )
    return (
        context.furniture
        or in_page_header
        or not (context.suspect is None or context.suspect in wrappers)
    )


def _has_good_block(labelled: Sequence[_LabelledBlock]) -> bool:
    return any(label is BlockLabel.GOOD for _, label in labelled)


def _drop_comment_sections(
    labelled: Sequence[_LabelledBlock],
) -> Iterator[_LabelledBlock]:
    """Drop blocks from each comment section heading up to the next heading of the same or higher rank."""
    level = 0
    for block, label in labelled:
        if block.place.heading and (not level or block.place.heading <= level):
            level = (
                block.place.heading
                if block.place.heading > 1 and _COMMENTS_HEADING.fullmatch(block.text)
                else 0
            )
        if not level:
            yield block, label


def _drop_before_headline(labelled: list[_LabelledBlock]) -> list[_LabelledBlock]:
    """Drop blocks before the headline's parent element if the headline is followed by a sibling block."""
    for (block, label), (next_block, _) in pairwise(labelled):
        if (
            block.place.heading == 1
            and label is BlockLabel.GOOD
            and next_block.place.parent == block.place.parent
        ):
            return list(
                dropwhile(
                    lambda item: item[0].place.element < block.place.parent, labelled
                )
            )
    return labelled


def _judge_by_neighbours(labelled: Sequence[_LabelledBlock]) -> Iterator[bool]:
    """Yield whether to keep each block.

    An undecided block with only one good neighbour must be nearly good, a heading before it, or its sibling.
    """
    before = _preceding_good_contexts(labelled)
    after = _preceding_good_contexts(labelled[::-1])[::-1]
    for (block, label), *neighbours in zip(labelled, before, after):
        # Inside an ambiguously named element, only count good neighbours from that same element.
        prev_good, next_good = (
            ctx if ctx and block.place.doubted in (None, ctx.doubted) else None
            for ctx in neighbours
        )
        if label in (BlockLabel.GOOD, BlockLabel.BAD):
            yield label is BlockLabel.GOOD
        elif prev_good and next_good:
            yield True
        else:
            good = prev_good or next_good
            is_title = block.place.heading > 0 and next_good is not None
            yield good is not None and (
                label is BlockLabel.NEARLY_GOOD
                or is_title
                or good.parent == block.place.parent
            )


def _preceding_good_contexts(
    labelled: Sequence[_LabelledBlock],
) -> list[ElementContext | None]:
    """For each block, return the previous good block's context, or None if there is none or a bad block intervenes.

    If all remaining blocks are inside article elements, the article boundaries count as good.
    """
    all_in_article = all(block.place.article is not None for block, _ in labelled)
    contexts, last_good, article = [], None, None
    for block, label in labelled:
        if all_in_article and block.place.article != article:
            article = block.place.article
            last_good = ElementContext(parent=block.place.parent)
        contexts.append(last_good)
        if label in (BlockLabel.GOOD, BlockLabel.BAD):
            last_good = block.place if label is BlockLabel.GOOD else None
    return contexts
